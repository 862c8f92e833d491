"""Small summaries per service and month that answer questions about any span of years without the workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the summaries: distinct counts are off by about 0.8 %, ranks by under 1 %.
GROUPS_LOG_K, VALUES_K = 14, 400


def summarize_months(observations: DataFrame) -> DataFrame:
    """One row per service and month with a value: their number, and sketches of the groups and of the values."""
    return observations.dropna(subset=["value"]).groupBy("service_code", "year_month").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.hll_sketch_agg("group_name", GROUPS_LOG_K).alias("groups"),
        F.kll_sketch_agg_double("value", VALUES_K).alias("amounts"),
    )


def span_statistics(summaries: DataFrame) -> DataFrame:
    """Number of values, distinct groups and median of every span of years of each service, from the summaries alone.

    Summaries are merged by year first. Spans pair the years in which a service has
    values, so their number depends on the calendar only.
    """
    merged = [
        F.sum("n_values").alias("n_values"), F.hll_union_agg("groups").alias("groups"), F.kll_merge_agg_double("amounts").alias("amounts"),
    ]
    years = summaries.groupBy("service_code", F.substring("year_month", 1, 4).cast("int").alias("year")).agg(*merged)
    first, last = (years.select("service_code", F.col("year").alias(name)) for name in ("first_year", "last_year"))
    spans = first.join(last, "service_code").where("first_year <= last_year")
    spans = spans.join(years, "service_code").where("year between first_year and last_year")
    return spans.groupBy("service_code", "first_year", "last_year").agg(*merged).select(
        "service_code", "first_year", "last_year", "n_values", F.hll_sketch_estimate("groups").alias("n_groups_est"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("p50_est"),
    )
