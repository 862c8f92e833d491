"""Integrity checks of the mart: each returns the violations as rows.

Parquet tables accept duplicate keys, nulls in required columns, dangling
foreign keys and over-long texts, so the constraints of the mart are jobs.
Every check is one aggregation or one anti join per table; none collects
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LENGTH_LIMITS
from .joins import lookup_join

# Keys that must be unique, per table: the primary key, then the natural key.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_month": ("month_id", "year_month"),
    "dim_group": ("group_id", "group_name"),
    "dim_service": ("service_id", "service_code"),
    "dim_metric": ("metric_id", "metric_name"),
    "fact_observation": ("fact_id",),
}

# Columns that must hold a value, per table (a fact's value may be null).
REQUIRED: dict[str, tuple[str, ...]] = {
    "dim_month": ("month_id", "year", "month", "year_month"),
    "dim_group": ("group_id", "group_name"),
    "dim_service": ("service_id", "service_code", "service_name"),
    "dim_metric": ("metric_id", "metric_name"),
    "fact_observation": ("fact_id", "month_id", "group_id", "service_id", "metric_id"),
}

# Fact column -> (dimension table, its id column).
FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "month_id": ("dim_month", "month_id"),
    "group_id": ("dim_group", "group_id"),
    "service_id": ("dim_service", "service_id"),
    "metric_id": ("dim_metric", "metric_id"),
}

ID_COLUMNS: dict[str, str] = {
    "dim_month": "month_id",
    "dim_group": "group_id",
    "dim_service": "service_id",
    "dim_metric": "metric_id",
}

NATURAL_KEYS: dict[str, str] = {
    "dim_month": "year_month",
    "dim_group": "group_name",
    "dim_service": "service_code",
    "dim_metric": "metric_name",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(tables: Mapping[str, DataFrame], keys: Mapping[str, tuple[str, ...]] = UNIQUE_KEYS) -> DataFrame:
    """Non-null key values held by two or more rows: table, column, value as text, row count."""
    frames = []
    for table, columns in keys.items():
        for column in columns:
            dup = (
                tables[table]
                .filter(F.col(column).isNotNull())
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .filter(F.col("n_rows") > 1)
            )
            frames.append(
                dup.select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"),
                    "n_rows",
                )
            )
    return _union(frames)


def check_not_null(tables: Mapping[str, DataFrame], required: Mapping[str, tuple[str, ...]] = REQUIRED) -> DataFrame:
    """Null counts of required columns, one row per column that has any."""
    frames = []
    for table, columns in required.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
        frames.append(
            counts.selectExpr(f"'{table}' as table_name", f"stack({len(columns)}, {stacked}) as (column_name, n_null)")
        )
    return _union(frames).filter(F.col("n_null") > 0).withColumn("n_null", F.col("n_null").cast("bigint"))


def check_foreign_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, tuple[str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Facts whose non-null dimension id matches no dimension row, found in one pass over the facts."""
    facts = tables["fact_observation"].select("fact_id", *keys)
    for column, (dim, dim_id) in keys.items():
        known = tables[dim].select(F.col(dim_id).alias(column)).distinct().withColumn(f"known_{column}", F.lit(True))
        facts = lookup_join(facts, known, column)
    misses = [
        F.when(F.col(c).isNotNull() & F.col(f"known_{c}").isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")))
        for c in keys
    ]
    return facts.select("fact_id", F.explode(F.array_compact(F.array(*misses))).alias("miss")).select("fact_id", "miss.*")


def check_lengths(
    tables: Mapping[str, DataFrame], limits: Mapping[str, Mapping[str, int]] = LENGTH_LIMITS
) -> DataFrame:
    """Dimension rows whose text is longer, in characters, than its column allows."""
    frames = []
    for table, columns in limits.items():
        for column, limit in columns.items():
            n = F.char_length(F.col(column))
            long_rows = tables[table].filter(n > limit)
            frames.append(
                long_rows.select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col(ID_COLUMNS[table]).cast("bigint").alias("id"),
                    n.cast("int").alias("n_chars"),
                )
            )
    return _union(frames)


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts per check and table, over the four checks."""
    unique = check_unique(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("n_violations"))
    not_null = check_not_null(tables).groupBy("table_name").agg(F.sum("n_null").alias("n_violations"))
    fk = check_foreign_keys(tables).agg(F.count(F.lit(1)).alias("n_violations"))
    fk = fk.select(F.lit("fact_observation").alias("table_name"), "n_violations")
    lengths = check_lengths(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("n_violations"))
    parts = [
        unique.select(F.lit("unique").alias("check_name"), "table_name", "n_violations"),
        not_null.select(F.lit("not_null").alias("check_name"), "table_name", "n_violations"),
        fk.select(F.lit("foreign_key").alias("check_name"), "table_name", "n_violations"),
        lengths.select(F.lit("length").alias("check_name"), "table_name", "n_violations"),
    ]
    out = _union(parts).filter(F.col("n_violations") > 0)
    return out.withColumn("n_violations", F.col("n_violations").cast("bigint"))


def duplicate_grains(facts: DataFrame) -> DataFrame:
    """Facts repeated at the grain month x group x service x metric (all four ids present)."""
    grain = ["month_id", "group_id", "service_id", "metric_id"]
    return (
        facts.dropna(subset=grain)
        .groupBy(*grain)
        .agg(
            F.count(F.lit(1)).alias("n_facts"),
            F.count_distinct("value").alias("n_values"),
            (F.count(F.lit(1)) > F.count("value")).alias("has_null"),
        )
        .filter(F.col("n_facts") >= 2)
    )


def stale_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Dimension rows whose id no fact refers to, with their natural key as text."""
    facts = tables["fact_observation"]
    frames = []
    for column, (dim, dim_id) in FOREIGN_KEYS.items():
        used = facts.select(F.col(column).alias(dim_id)).filter(F.col(dim_id).isNotNull()).distinct()
        unused = tables[dim].join(used, dim_id, "left_anti")
        frames.append(
            unused.select(
                F.lit(dim).alias("table_name"),
                F.col(dim_id).cast("bigint").alias("id"),
                F.col(NATURAL_KEYS[dim]).cast("string").alias("natural_key"),
            )
        )
    return _union(frames)


def value_profile(facts: DataFrame, dim_metric: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Counts, nulls, zeros and range of fact values per metric and service."""
    joined = facts.join(dim_metric.select("metric_id"), "metric_id", "left_semi").join(
        dim_service.select("service_id"), "service_id", "left_semi"
    )
    v = F.col("value")
    return joined.groupBy("metric_id", "service_id").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_if(v.isNull()).cast("bigint").alias("n_null"),
        F.count_if(v == 0).cast("bigint").alias("n_zero"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each table, nulls and repeats counted."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
        for n, df in tables.items()
    ]
    return _union(frames)
