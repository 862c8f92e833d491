"""Per-group monthly series: next-month forecast and level-shift detection.

Both work on the group means (one row per group and month), so a series is
bounded by the calendar whatever the fact volume. The forecast is a linear
trend fitted with Spark's regression aggregates; change points need a
search over each series and run as a grouped pandas step, one group's
months at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import month_index, month_key


def forecast_next_month(means: DataFrame, min_trend_months: int = 3, z: float = 1.96) -> DataFrame:
    """Linear-trend forecast of each group's next monthly mean, with a normal band.

    The trend is fitted by least squares over the month index of the non-null
    means. With fewer than `min_trend_months` points the forecast is the last
    mean and the band is empty.
    """
    valid = means.filter(F.col("mean_value").isNotNull()).withColumn("t", month_index(F.col("year_month")))
    y, x = F.col("mean_value"), F.col("t")
    fit = valid.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.max("t").alias("last_t"),
        F.max_by("mean_value", "t").alias("last_mean"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
    )
    trend_ok = (F.col("n_months") >= min_trend_months) & F.col("slope").isNotNull()
    nxt = F.col("last_t") + 1
    forecast = F.when(trend_ok, F.col("intercept") + F.col("slope") * nxt).otherwise(F.col("last_mean"))
    ss_res = F.greatest(F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")), F.lit(0.0))
    sd = F.when(
        trend_ok & (F.col("n_months") > 2), F.sqrt(F.try_divide(ss_res, F.col("n_months") - 2))
    )
    return fit.select(
        "group_id",
        month_key(nxt).alias("next_month"),
        F.col("n_months").cast("bigint").alias("n_months"),
        "last_mean",
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope"),
        forecast.alias("forecast"),
        (forecast - F.lit(z) * sd).alias("lower"),
        (forecast + F.lit(z) * sd).alias("upper"),
    )


CHANGEPOINT_SCHEMA = (
    "group_id long, year_month string, segment int, mean_before double, mean_after double, shift double"
)


def _split_points(y: np.ndarray, penalty: float, min_size: int) -> list[int]:
    """Binary segmentation: split where the drop in squared error beats the penalty, then recurse."""
    csum = np.concatenate([[0.0], np.cumsum(y)])
    csq = np.concatenate([[0.0], np.cumsum(y * y)])

    def sse(a: int, b: int) -> float:
        n = b - a
        s = csum[b] - csum[a]
        return float(csq[b] - csq[a] - s * s / n)

    points: list[int] = []
    stack = [(0, len(y))]
    while stack:
        lo, hi = stack.pop()
        if hi - lo < 2 * min_size:
            continue
        total = sse(lo, hi)
        best_gain, best_k = -1.0, -1
        for k in range(lo + min_size, hi - min_size + 1):
            gain = total - sse(lo, k) - sse(k, hi)
            if gain > best_gain:
                best_gain, best_k = gain, k
        if best_k > 0 and best_gain > penalty:
            points.append(best_k)
            stack.extend([(lo, best_k), (best_k, hi)])
    return sorted(points)


def _changepoints(min_size: int, penalty_scale: float):
    def detect(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("year_month")
        y = pdf["mean_value"].to_numpy(dtype=float)
        months = pdf["year_month"].tolist()
        empty = pd.DataFrame(columns=["group_id", "year_month", "segment", "mean_before", "mean_after", "shift"])
        if len(y) < 2 * min_size:
            return empty
        diffs = np.diff(y)
        mad = float(np.median(np.abs(diffs - np.median(diffs)))) if len(diffs) else 0.0
        sigma = mad / (0.6745 * math.sqrt(2.0))
        if sigma == 0.0:
            sigma = float(np.std(y)) * 0.1
        penalty = max(penalty_scale * sigma * sigma * math.log(len(y)), 1e-12)
        points = _split_points(y, penalty, min_size)
        if not points:
            return empty
        bounds = [0, *points, len(y)]
        seg_means = [float(y[a:b].mean()) for a, b in zip(bounds[:-1], bounds[1:])]
        gid = int(pdf["group_id"].iloc[0])
        rows = [
            (gid, months[p], i + 1, seg_means[i], seg_means[i + 1], seg_means[i + 1] - seg_means[i])
            for i, p in enumerate(points)
        ]
        return pd.DataFrame(rows, columns=empty.columns)

    return detect


def changepoint_months(means: DataFrame, min_size: int = 3, penalty_scale: float = 2.0) -> DataFrame:
    """Months where a group's mean level shifts: first month of each new segment.

    Each group's non-null means, in month order, are split by binary
    segmentation with a BIC-like penalty scaled by a robust noise estimate
    (median absolute deviation of month-to-month differences).
    """
    valid = means.filter(F.col("mean_value").isNotNull()).select("group_id", "year_month", "mean_value")
    return valid.groupBy("group_id").applyInPandas(_changepoints(min_size, penalty_scale), CHANGEPOINT_SCHEMA)
