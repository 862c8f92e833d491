"""Integrity and profiling jobs over the stored mart tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks as C
from ..sources.tables import TableSet

MART_TABLES = ("dim_month", "dim_group", "dim_service", "dim_metric", "fact_observation")


def mart_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five stored mart tables by name."""
    t = TableSet(spark, folder)
    return {name: t(name) for name in MART_TABLES}


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and natural key values held by more than one row."""
    return C.check_unique(mart_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the mart's required columns."""
    return C.check_not_null(mart_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose dimension ids point to no dimension row."""
    return C.check_foreign_keys(mart_tables(spark, folder))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Stored texts longer than the mart allows."""
    return C.check_lengths(mart_tables(spark, folder))


def mart_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts per check and table."""
    return C.integrity_report(mart_tables(spark, folder))


def duplicate_fact_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts repeated at the month x group x service x metric grain."""
    return C.duplicate_grains(TableSet(spark, folder)("fact_observation"))


def stale_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Stored dimension members that no fact refers to."""
    return C.stale_members(mart_tables(spark, folder))


def fact_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, nulls, zeros and range of fact values per metric and service."""
    t = TableSet(spark, folder)
    return C.value_profile(t("fact_observation"), t("dim_metric"), t("dim_service"))


def mart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each stored mart table."""
    return C.row_counts(mart_tables(spark, folder))


def dimension_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Up to n rows of the stored group dimension, for a quick look."""
    return TableSet(spark, folder)("dim_group").limit(n)


# Independent statements of the check jobs in DuckDB SQL, over the mart tables
# registered as views under their own names; tests compare each job with its statement.
CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS n_rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t, cols in C.UNIQUE_KEYS.items()
    for c in cols
)

CHECK_NOT_NULL_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
    for t, cols in C.REQUIRED.items()
    for c in cols
) + "\n) WHERE n_null > 0"

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT f.fact_id, '{c}' AS column_name, f.{c} AS value FROM fact_observation f "
    f"WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{i} = f.{c})"
    for c, (d, i) in C.FOREIGN_KEYS.items()
)

CHECK_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {C.ID_COLUMNS[t]} AS id, "
    f"CAST(length({c}) AS INTEGER) AS n_chars FROM {t} WHERE length({c}) > {n}"
    for t, cols in C.LENGTH_LIMITS.items()
    for c, n in cols.items()
)

MART_INTEGRITY_REPORT_SQL = f"""
SELECT check_name, table_name, n_violations FROM (
  SELECT 'unique' AS check_name, table_name, COUNT(*) AS n_violations FROM ({CHECK_UNIQUE_KEYS_SQL}) GROUP BY 2
  UNION ALL SELECT 'not_null', table_name, SUM(n_null) FROM ({CHECK_NOT_NULL_SQL}) GROUP BY 2
  UNION ALL SELECT 'foreign_key', 'fact_observation', COUNT(*) FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT 'length', table_name, COUNT(*) FROM ({CHECK_LENGTHS_SQL}) GROUP BY 2
) WHERE n_violations > 0
"""

DUPLICATE_FACT_GRAINS_SQL = """
SELECT month_id, group_id, service_id, metric_id, COUNT(*) AS n_facts, COUNT(DISTINCT value) AS n_values,
       COUNT(*) > COUNT(value) AS has_null
FROM fact_observation
WHERE month_id IS NOT NULL AND group_id IS NOT NULL AND service_id IS NOT NULL AND metric_id IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2
"""

STALE_DIMENSION_MEMBERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS table_name, x.{i} AS id, CAST(x.{C.NATURAL_KEYS[d]} AS VARCHAR) AS natural_key FROM {d} x "
    f"WHERE NOT EXISTS (SELECT 1 FROM fact_observation f WHERE f.{c} = x.{i})"
    for c, (d, i) in C.FOREIGN_KEYS.items()
)

FACT_VALUE_PROFILE_SQL = """
SELECT metric_id, service_id, COUNT(*) AS n_facts, COUNT(*) FILTER (WHERE value IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE value = 0) AS n_zero, MIN(value) AS min_value, MAX(value) AS max_value,
       AVG(value) AS mean_value
FROM fact_observation
WHERE metric_id IN (SELECT metric_id FROM dim_metric) AND service_id IN (SELECT service_id FROM dim_service)
GROUP BY metric_id, service_id
"""

MART_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows FROM {t}" for t in MART_TABLES
)
