"""Report jobs over the stored mart tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import INDICATOR_METRIC, REPORT_GROUPS, REPORT_METRIC
from ..operators import report as R
from ..sources.tables import TableSet


def _mart(spark: SparkSession, folder: str):
    t = TableSet(spark, folder)
    return (
        t("fact_observation"),
        t("dim_metric", "metric_id", "metric_name"),
        t("dim_month", "month_id", "year_month"),
    )


def group_monthly_mean(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Mean of the metric per month and group id, across services and repeated facts."""
    return R.group_means(R.target_facts(*_mart(spark, folder), metric))


def overall_monthly_mean(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Unweighted mean of the group means per month."""
    return R.overall_means(group_monthly_mean(spark, folder, metric))


def overall_monthly_change(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Month-over-month percentage change of the overall mean."""
    return R.overall_changes(overall_monthly_mean(spark, folder, metric))


def group_monthly_change(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Month-over-month percentage change of each group's mean."""
    return R.group_changes(group_monthly_mean(spark, folder, metric))


def variance_gaps(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Group change minus overall change per month, for groups with a dimension row."""
    t = TableSet(spark, folder)
    return R.variance_gaps(*_mart(spark, folder), t("dim_group", "group_id", "group_name"), metric)


def variance_report(
    spark: SparkSession, folder: str, metric: str = REPORT_METRIC, groups=REPORT_GROUPS
) -> DataFrame:
    """Flagship monthly report: overall change and each listed group's gap, one column per group."""
    t = TableSet(spark, folder)
    return R.variance_report(*_mart(spark, folder), t("dim_group", "group_id", "group_name"), metric, groups)


def indicator_variance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The variance report of the overall service-quality indicator."""
    return variance_report(spark, folder, INDICATOR_METRIC)


def variance_report_all_groups(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """The report over every group name present, one row per month and name."""
    t = TableSet(spark, folder)
    return R.variance_report_long(*_mart(spark, folder), t("dim_group", "group_id", "group_name"), metric)


def variance_report_by_service(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """Variance gaps computed within each service."""
    t = TableSet(spark, folder)
    return R.variance_gaps_by_service(
        *_mart(spark, folder),
        t("dim_group", "group_id", "group_name"),
        t("dim_service", "service_id", "service_code"),
        metric,
    )


def sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# Independent statements of the report jobs in DuckDB SQL, over the mart tables
# registered as views under their own names; tests compare each job with its statement.
_CHOSEN = f"""chosen AS (
  SELECT m.year_month, f.group_id, f.service_id, f.value
  FROM fact_observation f JOIN dim_month m ON f.month_id = m.month_id
  WHERE f.metric_id IN (SELECT metric_id FROM dim_metric WHERE metric_name = {sql_literal(REPORT_METRIC)})
)"""

GROUP_MONTHLY_MEAN_SQL = f"""
WITH {_CHOSEN}
SELECT year_month, group_id, AVG(value) AS mean_value FROM chosen GROUP BY year_month, group_id
"""

OVERALL_MONTHLY_MEAN_SQL = f"""
WITH {_CHOSEN}, g AS (SELECT year_month, group_id, AVG(value) AS mean_value FROM chosen GROUP BY 1, 2)
SELECT year_month, AVG(mean_value) AS overall_mean FROM g GROUP BY year_month
"""

OVERALL_MONTHLY_CHANGE_SQL = f"""
WITH {_CHOSEN}, g AS (SELECT year_month, group_id, AVG(value) AS mean_value FROM chosen GROUP BY 1, 2),
o AS (SELECT year_month, AVG(mean_value) AS v FROM g GROUP BY 1),
l AS (SELECT year_month, v, LAG(v) OVER (ORDER BY year_month) AS p FROM o)
SELECT year_month, COALESCE((v - p) / NULLIF(p, 0) * 100, 0) AS overall_change FROM l
"""

GROUP_MONTHLY_CHANGE_SQL = f"""
WITH {_CHOSEN}, g AS (SELECT year_month, group_id, AVG(value) AS v FROM chosen GROUP BY 1, 2),
l AS (SELECT year_month, group_id, v, LAG(v) OVER (PARTITION BY group_id ORDER BY year_month) AS p FROM g)
SELECT year_month, group_id, COALESCE((v - p) / NULLIF(p, 0) * 100, 0) AS group_change FROM l
"""

VARIANCE_GAPS_SQL = f"""
WITH {_CHOSEN}, g AS (SELECT year_month, group_id, AVG(value) AS v FROM chosen GROUP BY 1, 2),
o AS (SELECT year_month, AVG(v) AS v FROM g GROUP BY 1),
oc AS (SELECT year_month, COALESCE((v - LAG(v) OVER w) / NULLIF(LAG(v) OVER w, 0) * 100, 0) AS overall_change
       FROM o WINDOW w AS (ORDER BY year_month)),
gc AS (SELECT year_month, group_id,
              COALESCE((v - LAG(v) OVER w) / NULLIF(LAG(v) OVER w, 0) * 100, 0) AS group_change
       FROM g WINDOW w AS (PARTITION BY group_id ORDER BY year_month))
SELECT gc.year_month, gc.group_id, d.group_name, oc.overall_change, gc.group_change,
       gc.group_change - oc.overall_change AS gap
FROM gc JOIN oc USING (year_month) JOIN dim_group d ON d.group_id = gc.group_id
"""

VARIANCE_REPORT_ALL_GROUPS_SQL = f"""
WITH gaps AS ({VARIANCE_GAPS_SQL})
SELECT year_month, group_name,
       CAST(ROUND(CAST(MAX(overall_change) AS DECIMAL(38,8)), 2) AS DOUBLE) AS overall_change,
       CAST(ROUND(CAST(MAX(gap) AS DECIMAL(38,8)), 2) AS DOUBLE) AS gap
FROM gaps WHERE group_name IS NOT NULL GROUP BY year_month, group_name
"""

VARIANCE_REPORT_BY_SERVICE_SQL = f"""
WITH {_CHOSEN},
g AS (SELECT service_id, year_month, group_id, AVG(value) AS v FROM chosen GROUP BY 1, 2, 3),
o AS (SELECT service_id, year_month, AVG(v) AS v FROM g GROUP BY 1, 2),
oc AS (SELECT service_id, year_month,
              COALESCE((v - LAG(v) OVER w) / NULLIF(LAG(v) OVER w, 0) * 100, 0) AS overall_change
       FROM o WINDOW w AS (PARTITION BY service_id ORDER BY year_month)),
gc AS (SELECT service_id, year_month, group_id,
              COALESCE((v - LAG(v) OVER w) / NULLIF(LAG(v) OVER w, 0) * 100, 0) AS group_change
       FROM g WINDOW w AS (PARTITION BY service_id, group_id ORDER BY year_month))
SELECT s.service_code, gc.year_month, gc.group_id, oc.overall_change, gc.group_change,
       gc.group_change - oc.overall_change AS gap
FROM gc JOIN oc USING (service_id, year_month) JOIN dim_group d ON d.group_id = gc.group_id
JOIN dim_service s ON s.service_id = gc.service_id
"""
