"""Analysis jobs over the stored mart and the incoming workbooks of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import REPORT_METRIC
from ..operators import analytics as A
from ..operators import grains as G
from ..operators import report as R
from ..operators import series
from ..operators.joins import lookup_join
from ..sources.tables import TableSet
from .ingest import IncomingBatch
from .report import GROUP_MONTHLY_MEAN_SQL, group_monthly_mean, sql_literal


def group_rankings(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Monthly rank of each group by its mean of the metric, best first."""
    return A.group_rankings(group_monthly_mean(spark, folder, metric))


def top_groups_per_year(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """The three groups with the highest yearly mean in each year."""
    return A.top_groups_per_year(group_monthly_mean(spark, folder, metric))


def yearly_group_rollup(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Yearly means by group with yearly and grand subtotals, over raw facts."""
    t = TableSet(spark, folder)
    facts = R.target_facts(
        t("fact_observation"), t("dim_metric", "metric_id", "metric_name"), t("dim_month", "month_id", "year_month"), metric
    )
    return A.yearly_rollup(facts)


def service_metric_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Fact counts and means for every service and metric combination, with subtotals."""
    return A.service_metric_cube(TableSet(spark, folder)("fact_observation"))


def month_coverage_gaps(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Months missing inside each group's observed span."""
    return A.coverage_gaps(group_monthly_mean(spark, folder, metric))


def value_anomalies(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Group-months far from the group's own history (|z| > 3)."""
    return A.value_anomalies(group_monthly_mean(spark, folder, metric))


def forecast_next_month(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Linear-trend forecast of next month's mean per group."""
    return series.forecast_next_month(group_monthly_mean(spark, folder, metric))


def changepoint_months(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Months where a group's level shifts, by binary segmentation of its series."""
    return series.changepoint_months(group_monthly_mean(spark, folder, metric))


#: A grain and an age as numbers, see `operators.grains`.
NUMBERED, ROW_AGE = ("year_month", "label_id"), ("row_age",)


def numbered_observations(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Unpadded observations with their file, `label_id` and `row_age`, and the names by `label_id`."""
    b = IncomingBatch.from_folder(spark, folder)
    labels = G.number_labels(b.label_triples())
    obs = G.with_numbers(b.observations(pad_months=False, extra=("file_id", "row_idx")), labels)
    obs = lookup_join(obs, G.number_files(b.listing), "file_id", "inner")
    return obs.select(*NUMBERED, "value", "file_id", "modified_at", G.row_age().alias("row_age")), labels


def latest_value_per_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Observations merged into a grain-keyed table where the newest workbook wins."""
    obs, labels = numbered_observations(spark, folder)
    obs = obs.drop("modified_at")
    return G.with_names(A.merge_latest(empty_like(obs), obs, NUMBERED, ROW_AGE), labels).select(*A.GRAIN, "value", "file_id")


def variance_report_latest_values(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """The wide variance report from the incoming workbooks, each grain counted once at its newest value.

    A workbook re-published under another name, or revised later, repeats
    its grains; averaging every copy lets repeated files weigh more. Here
    each (month, group, service, metric) keeps only the value of its newest
    file before the group means are taken.
    """
    latest = latest_value_per_grain(spark, folder)
    return R.variance_report_from_observations(latest, metric)


def revised_values(spark: SparkSession, folder: str) -> DataFrame:
    """Grains whose value differs between workbooks."""
    b = IncomingBatch.from_folder(spark, folder)
    labels = G.number_labels(b.label_triples())
    revised = A.revised_values(G.with_numbers(b.observations(pad_months=False, extra=("file_id",)), labels), NUMBERED)
    return G.with_names(revised, labels).select(*A.GRAIN, "n_values", "min_value", "max_value", "n_files")


def approx_distinct_groups_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting groups per month and service."""
    return A.distinct_groups_estimate(IncomingBatch.from_folder(spark, folder).observations(pad_months=False))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of values per metric and service."""
    return A.value_quantiles(IncomingBatch.from_folder(spark, folder).observations(pad_months=False))


def group_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming group names that differ only by case, accent form or spacing."""
    obs = IncomingBatch.from_folder(spark, folder).observations()
    return A.name_variants(obs.select("group_name"))


def empty_like(df: DataFrame) -> DataFrame:
    """An empty frame with the schema of `df`."""
    return df.filter(F.lit(False))


# Independent statements of the exact analyses in DuckDB SQL, over the mart tables
# registered as views under their own names; tests compare each job with its statement.
_MEANS = f"means AS ({GROUP_MONTHLY_MEAN_SQL})"

GROUP_RANKINGS_SQL = f"""
WITH {_MEANS}, v AS (SELECT * FROM means WHERE mean_value IS NOT NULL)
SELECT year_month, group_id, mean_value,
       CAST(RANK() OVER (PARTITION BY year_month ORDER BY mean_value DESC) AS INTEGER) AS rank,
       CAST(COUNT(*) OVER (PARTITION BY year_month) AS INTEGER) AS n_groups
FROM v
"""

TOP_GROUPS_PER_YEAR_SQL = f"""
WITH {_MEANS},
y AS (SELECT CAST(substr(year_month, 1, 4) AS INTEGER) AS year, group_id, AVG(mean_value) AS yearly_mean
      FROM means WHERE mean_value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY yearly_mean DESC, group_id) AS position FROM y)
SELECT year, CAST(position AS INTEGER) AS position, group_id, yearly_mean FROM r WHERE position <= 3
"""

YEARLY_GROUP_ROLLUP_SQL = f"""
WITH chosen AS (
  SELECT CAST(substr(m.year_month, 1, 4) AS INTEGER) AS year, f.group_id, f.value
  FROM fact_observation f JOIN dim_month m ON f.month_id = m.month_id
  WHERE f.metric_id IN (SELECT metric_id FROM dim_metric WHERE metric_name = {sql_literal(REPORT_METRIC)}))
SELECT year, group_id, CAST(2 - GROUPING(year) - GROUPING(group_id) AS INTEGER) AS level,
       COUNT(*) AS n_facts, AVG(value) AS mean_value
FROM chosen GROUP BY ROLLUP (year, group_id)
"""

SERVICE_METRIC_CUBE_SQL = """
SELECT service_id, metric_id, GROUPING(service_id) = 1 AS all_services, GROUPING(metric_id) = 1 AS all_metrics,
       COUNT(*) AS n_facts, AVG(value) AS mean_value
FROM fact_observation GROUP BY CUBE (service_id, metric_id)
"""

MONTH_COVERAGE_GAPS_SQL = f"""
WITH {_MEANS},
idx AS (SELECT group_id, year_month,
               CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1 AS i
        FROM means),
span AS (SELECT group_id, MIN(i) AS lo, MAX(i) AS hi FROM idx GROUP BY group_id),
every AS (SELECT group_id, UNNEST(range(lo, hi + 1)) AS i FROM span)
SELECT e.group_id, printf('%04d-%02d', e.i // 12, e.i % 12 + 1) AS year_month
FROM every e WHERE NOT EXISTS (SELECT 1 FROM idx x WHERE x.group_id = e.group_id AND x.i = e.i)
"""

VALUE_ANOMALIES_SQL = f"""
WITH {_MEANS}, v AS (SELECT * FROM means WHERE mean_value IS NOT NULL),
s AS (SELECT group_id, COUNT(*) AS n, AVG(mean_value) AS mu, STDDEV_POP(mean_value) AS sigma FROM v GROUP BY 1)
SELECT v.year_month, v.group_id, v.mean_value, (v.mean_value - s.mu) / s.sigma AS z
FROM v JOIN s USING (group_id)
WHERE s.n >= 6 AND s.sigma > 0 AND abs((v.mean_value - s.mu) / s.sigma) > 3
"""
