"""Analyses: exact ones against plain Python, estimates against their error bounds."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from kpimart.operators import series
from kpimart.plans import report as jobs

MEANS = "year_month string, group_id bigint, mean_value double"


@pytest.fixture(scope="module")
def means_sf01(spark, sf01):
    return jobs.group_monthly_mean(spark, sf01).cache()


def test_forecast_recovers_a_linear_trend(spark):
    months = [f"2019-{m:02d}" for m in range(1, 13)]
    means = spark.createDataFrame([(ym, 1, 10.0 + 2 * i) for i, ym in enumerate(months)], MEANS)
    r = series.forecast_next_month(means).collect()[0]
    assert r["next_month"] == "2020-01" and math.isclose(r["forecast"], 34.0) and math.isclose(r["slope"], 2.0)


def test_changepoint_finds_a_step(spark):
    months = [f"{2018 + i // 12}-{i % 12 + 1:02d}" for i in range(24)]
    values = [50.0 + (0.3 if i % 2 else -0.3) for i in range(12)] + [70.0 + (0.3 if i % 2 else -0.3) for i in range(12)]
    means = spark.createDataFrame([(ym, 7, v) for ym, v in zip(months, values)], MEANS)
    got = [(r["group_id"], r["year_month"]) for r in series.changepoint_months(means).collect()]
    assert got == [(7, "2019-01")]


def test_latest_values_report_counts_each_grain_once(spark, sf001):
    from kpimart.plans import analytics as jobs
    from kpimart.plans.ingest import variance_report_from_workbooks

    latest = jobs.variance_report_latest_values(spark, sf001)
    assert latest.columns == variance_report_from_workbooks(spark, sf001).columns
    grains = jobs.latest_value_per_grain(spark, sf001)
    assert grains.count() == grains.select("year_month", "group_name", "service_code", "metric_name").distinct().count()
    assert latest.count() > 0
