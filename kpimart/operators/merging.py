"""Merging a batch into a mart: figures it holds are updated or added, all others stay.

A figure's grain is its month, group, service and metric by name. Names are never
joined to facts: each dimension id is mapped to the largest id of the same name,
and grains are compared by those four ids.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.mart import MartIntegrityError
from ..sources.monthly import FACTS, MonthlyMart
from . import star as S
from .joins import lookup_join
from .keys import assign_ids
from .loading import ID_COLUMNS, validate

log = logging.getLogger(__name__)

GRAIN_IDS = [f"grain_{c}" for c in ID_COLUMNS]


@dataclass
class MergeOutcome:
    """What a merge did: new members by dimension, facts written and removed, and the months rewritten."""

    new_members: dict[str, int] = field(default_factory=dict)
    facts_written: int = 0
    facts_removed: int = 0
    unresolved: int = 0
    months: list[str] = field(default_factory=list)


def with_grain(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Facts with the four ids of their grain; an id without a dimension row or with a null name has none."""
    for name, (_, id_col, key) in S.DIMENSIONS.items():
        rows = dimensions[name].select(id_col, key)
        same_name = rows.join(S.key_map(rows, id_col, key).withColumnRenamed(id_col, f"grain_{id_col}"), key)
        # An id stored twice under different names would repeat its facts; it counts for the larger.
        ids = same_name.groupBy(id_col).agg(F.max(f"grain_{id_col}").alias(f"grain_{id_col}"))
        facts = lookup_join(facts, ids, id_col, "left")
    return facts


def changed_figures(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch figures that the mart doesn't hold exactly so: one fact with the same ids and value.

    `stored` has its grain ids, `batch` one row per grain with the ids it is to get.
    """
    held = stored.dropna(subset=GRAIN_IDS).groupBy(*GRAIN_IDS).agg(
        F.count(F.lit(1)).alias("n_held"), F.min(F.struct(*ID_COLUMNS, "value")).alias("held")
    )
    figures = batch.select("year_month", *ID_COLUMNS, "value", *[F.col(c).alias(g) for c, g in zip(ID_COLUMNS, GRAIN_IDS)])
    same = F.col("n_held") == 1
    for column in (*ID_COLUMNS, "value"):
        same &= F.col(f"held.{column}").eqNullSafe(F.col(column))
    return figures.join(held, GRAIN_IDS, "left").where(~F.coalesce(same, F.lit(False))).select(
        "year_month", *ID_COLUMNS, "value", *GRAIN_IDS
    )


def merge_figures(mart: MonthlyMart, figures: DataFrame, services: DataFrame) -> MergeOutcome:
    """Merge figures, one per grain by natural key, into the mart; raises before any write if a row breaks a constraint.

    All stored facts of a changed grain give way to one new fact, numbered after the
    largest fact id. Only months with a changed figure are rewritten, so merging the
    same figures again writes nothing. Facts without a grain stay. `services` lists
    the configured services, which join the dimension with or without figures.
    """
    outcome = MergeOutcome()
    figures = materialize(figures.select(*S.FACT_KEY_COLUMNS, "value"), "figures")
    if figures.isEmpty():
        log.warning("no figures to merge: the mart is unchanged")
        return outcome
    stored = {name: mart.read(table) for name, (table, _, _) in S.DIMENSIONS.items()}
    names = services.groupBy("service_code").agg(F.min("service_name").alias("service_name"))
    months = S.month_dimension(figures)
    new = {
        "month": S.next_members(months, stored["month"], "month_id", "year_month", months),
        "group": S.next_members(figures, stored["group"], "group_id", "group_name"),
        "service": S.next_members(services, stored["service"], "service_id", "service_code", names),
        "metric": S.next_members(figures, stored["metric"], "metric_id", "metric_name"),
    }
    new = {name: materialize(rows, "members") for name, rows in new.items()}
    full = {name: rows.unionByName(new[name].select(*rows.columns)) for name, rows in stored.items()}

    resolved = materialize(S.attach_ids(figures, full).select("year_month", *ID_COLUMNS, "value"), "resolved")
    batch = resolved.dropna(subset=ID_COLUMNS)
    outcome.unresolved = resolved.count() - batch.count()
    if outcome.unresolved:
        log.warning("%s figures without a dimension row are left out", outcome.unresolved)
    # Facts of other months can't share a grain with the batch, so their partitions aren't read.
    near = [r[0] for r in months.select("year_month").collect()]
    facts = with_grain(mart.facts_by_month().where(F.col("year_month").isin(near)), stored)
    changed = materialize(changed_figures(facts, batch), "changed")
    last = mart.read(FACTS).agg(F.coalesce(F.max("fact_id"), F.lit(0))).first()[0]
    added = assign_ids(changed, "fact_id", start=last + 1)

    table_of = {name: table for name, (table, _, _) in S.DIMENSIONS.items()}
    problems = validate({table_of[n]: r for n, r in new.items()}, {table_of[n]: r for n, r in stored.items()}, added)
    if problems:
        raise MartIntegrityError(f"merge refused: {problems}", problems)

    outcome.months = sorted(r[0] for r in changed.select("year_month").distinct().collect())
    held = facts.where(F.col("year_month").isin(outcome.months))
    kept = held.join(changed.select(*GRAIN_IDS), GRAIN_IDS, "left_anti")
    columns = ["fact_id", *ID_COLUMNS, "value", "year_month"]
    merged = materialize(kept.select(*columns).unionByName(added.select(*columns)), "merged")
    outcome.facts_written = added.count()
    outcome.facts_removed = held.count() + outcome.facts_written - merged.count()
    for name, rows in new.items():
        outcome.new_members[name] = rows.count()
        if outcome.new_members[name]:
            mart.append(table_of[name], rows)
    if outcome.months:
        mart.rewrite_months(merged)
    return outcome
