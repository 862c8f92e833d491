"""Surrogate keys: consecutive ids for the rows of a DataFrame, without a single-task sort.

Rows are numbered inside each partition, the partition sizes are counted
(one small row per partition), and each partition adds the sizes of the
partitions before it. With an order, the rows are first range-partitioned
and sorted within partitions, so the partition order is the global order.
The rows and their in-partition numbers are first written as a table under
the shared checkpoint folder: the ids derive from the stored numbers, so a
recomputation after a lost executor reads the same numbers instead of
renumbering rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


SMALL_ORDERED = 1_000_000  # rows numbered in one sorted task when the order key is unique


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str] | None = None,
    start: int = 1,
    small_limit: int = SMALL_ORDERED,
) -> DataFrame:
    """Add `id_col` with ids start, start + 1, ... (in `order_by` order when given).

    `order_by` must be a unique key of `df` (as new dimension members are).
    Up to `small_limit` rows are then numbered by a row number over that
    order: the order is total, so a recomputation gives the same ids and no
    checkpoint is needed. Larger inputs, and unordered ones, take the
    partition-offset path.
    """
    spark = df.sparkSession
    if order_by:
        n = df.count()
        if n <= small_limit:
            w = Window.orderBy(*order_by)
            return df.withColumn(id_col, (F.row_number().over(w) + F.lit(start - 1)).cast("bigint"))
    base = df
    if order_by:
        base = base.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    base = materialize(base.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftrightunsigned(F.col("_row"), _ROW_BITS)
    sizes = sorted(
        (r["_part"], r["n"]) for r in base.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    if not sizes:
        return base.drop("_row").withColumn(id_col, F.lit(None).cast("bigint"))
    before = [0, *accumulate(n for _, n in sizes)][:-1]
    offsets = spark.createDataFrame([(p, o) for (p, _), o in zip(sizes, before)], "_part long, _offset long")
    pos = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = base.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, (F.lit(start) + F.col("_offset") + pos).cast("bigint")).drop(
        "_row", "_part", "_offset"
    )
