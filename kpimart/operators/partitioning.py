"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when a scan would leave most of the cluster's cores idle.

    A Parquet row group cannot be split, so a table written as a few large
    row groups is scanned by a few tasks; a row-level explode after it would
    then run on those tasks alone. Only a scan with at most half as many
    splits as cores is spread (a gain of at least 2x for the cost of one
    shuffle); large tables scan as many splits and are left as they are. The
    repartition has no key, so no hot key can gather in one task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= target:
        return df.repartition(target)
    return df
