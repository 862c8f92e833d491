"""A mart of ordinary Parquet tables whose facts are partitioned by month.

Any reader of Parquet can use the folder. A load appends new dimension members
and rewrites the months it changes with a dynamic partition overwrite: Spark
stages all new files first and swaps the partitions in when the write has
succeeded, so a failed write leaves the old facts. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from .mart import MART_TABLES, SCHEMAS

FACTS = "fact_observation"


class MonthlyMart:
    """The five mart tables under one folder; facts lie in one partition per `year_month`, whichever id the month has."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create(self, tables: Mapping[str, DataFrame]) -> "MonthlyMart":
        """Write all tables into a folder that has none yet."""
        for name in MART_TABLES:
            rows = tables[name].select(*columns(name))
            if name == FACTS:
                months = tables["dim_month"].groupBy("month_id").agg(F.max("year_month").alias("year_month"))
                rows = lookup_join(rows, months, "month_id", "left")
                _by_month(rows).write.partitionBy("year_month").parquet(self.path(name))
            else:
                rows.write.parquet(self.path(name))
        return self

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table)).select(*columns(table))

    def facts_by_month(self) -> DataFrame:
        """The facts with the month of their partition; a filter on it reads only those partitions."""
        return self.spark.read.schema(f"{SCHEMAS[FACTS]}, year_month string").parquet(self.path(FACTS))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in MART_TABLES}

    def append(self, table: str, rows: DataFrame) -> None:
        rows.select(*columns(table)).write.mode("append").parquet(self.path(table))

    def rewrite_months(self, facts: DataFrame) -> None:
        """Put `facts`, which have a `year_month`, in place of all facts of their months; other months stay untouched.

        They must not be read from this table lazily: store them elsewhere first.
        """
        writer = _by_month(facts.select(*columns(FACTS), "year_month")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(self.path(FACTS))


def _by_month(facts: DataFrame) -> DataFrame:
    """Facts of a month together, so it gets few files; adaptive execution splits the large ones."""
    return facts.hint("rebalance", F.col("year_month"))


def columns(table: str) -> list[str]:
    """Column names of a mart table."""
    return [c.split(" ")[0] for c in SCHEMAS[table].split(", ")]
