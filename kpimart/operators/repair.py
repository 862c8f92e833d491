"""Repairing a stored mart: one member per name, facts that follow it, and the rest set aside with a reason."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LENGTH_LIMITS
from . import checks as C
from .joins import lookup_join


@dataclass
class Repair:
    """The repaired tables and, for each table, the rows set aside with the column and the reason."""

    tables: dict[str, DataFrame]
    set_aside: dict[str, DataFrame]


def _fault(table: str) -> Column:
    """Why a dimension row can't stay, as `column: reason`; null when it is sound."""
    faults = [F.when(F.col(c).isNull(), F.lit(f"{c}: missing")) for c in C.REQUIRED[table]]
    faults += [F.when(F.char_length(c) > n, F.lit(f"{c}: over {n} characters")) for c, n in LENGTH_LIMITS[table].items()]
    return F.coalesce(*faults)


def repair_dimension(table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Kept members, rows set aside with their reason, and the kept id of every id that leads to one.

    Rows with a missing value or an over-long text are set aside. Of several sound
    rows of one name, the one with the largest id stays and the others are merged
    into it. Of rows that share an id, only the first name is kept.
    """
    id_col, key = C.ID_COLUMNS[table], C.NATURAL_KEYS[table]
    marked = rows.withColumn("reason", _fault(table))
    order = Window.partitionBy("reason", id_col).orderBy(*[c for c in rows.columns if c != id_col])
    repeat = marked["reason"].isNull() & (F.row_number().over(order) > 1)
    marked = marked.withColumn("reason", F.when(repeat, F.lit(f"{id_col}: used before")).otherwise(F.col("reason")))
    same_name = Window.partitionBy("reason", key)
    marked = marked.withColumn("kept_id", F.when(F.col("reason").isNull(), F.max(id_col).over(same_name)))
    merged = F.col("kept_id") != F.col(id_col)
    reason = F.when(merged, F.concat(F.lit(f"{key}: merged into "), F.col("kept_id"))).otherwise(F.col("reason"))
    marked = marked.withColumn("reason", reason)
    kept = marked.where("reason is null").select(*rows.columns)
    aside = marked.where("reason is not null").select(*rows.columns, "reason")
    return kept, aside, marked.where("kept_id is not null").select(id_col, "kept_id")


def repair(tables: Mapping[str, DataFrame]) -> Repair:
    """Make the five mart tables meet their constraints, in one pass over the facts.

    Facts of merged members are repointed to the kept one; several facts of one
    grain all stay. Facts with a missing id, or one that leads to no kept member, are
    set aside unchanged. Fact ids are unique by the way loads number them and aren't
    looked at.
    """
    kept, aside = {}, {}
    facts = tables["fact_observation"]
    columns = facts.columns
    faults = []
    for id_col, (table, _) in C.FOREIGN_KEYS.items():
        kept[table], aside[table], ids = repair_dimension(table, tables[table])
        facts = lookup_join(facts, ids.withColumnRenamed("kept_id", f"kept_{id_col}"), id_col, "left")
        missing = F.when(F.col(id_col).isNull(), F.lit(f"{id_col}: missing"))
        faults.append(F.coalesce(missing, F.when(F.col(f"kept_{id_col}").isNull(), F.lit(f"{id_col}: no such member"))))
    facts = facts.withColumn("reason", F.coalesce(*faults))
    repointed = [F.col(f"kept_{c}").alias(c) if c in C.FOREIGN_KEYS else F.col(c) for c in columns]
    kept["fact_observation"] = facts.where("reason is null").select(*repointed)
    aside["fact_observation"] = facts.where("reason is not null").select(*columns, "reason")
    return Repair(kept, aside)


def set_aside_counts(repaired: Repair) -> DataFrame:
    """How many rows of each table were set aside, by reason; merged members count as one reason."""
    frames = [
        rows.groupBy(F.lit(table).alias("table_name"), F.regexp_replace("reason", "merged into .*", "merged").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        for table, rows in repaired.set_aside.items()
    ]
    return reduce(DataFrame.unionByName, frames)
