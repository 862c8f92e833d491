"""Reading the tables of a folder: one Parquet table per name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table `name` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a Parquet table, projecting `columns` so that only they are read."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


class TableSet:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns or None)
