"""Star schema: dimensions of a batch, upserts with stable surrogate ids, key resolution.

Stored dimension members are never updated or deleted. New members get ids
after the largest stored id, in ascending binary order of their natural key,
so a reload of the same batch changes no id and the numbering never depends
on file order. Facts take the largest id of their key and are dropped, and
counted, when any key is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import SERVICES
from ..functions import month_number, month_year
from ..session import materialize
from .joins import lookup_join
from .keys import assign_ids

FACT_KEY_COLUMNS = ("year_month", "group_name", "service_code", "metric_name")

# Dimension name -> (table, id column, natural key column, fact key column).
DIMENSIONS: dict[str, tuple[str, str, str]] = {
    "month": ("dim_month", "month_id", "year_month"),
    "group": ("dim_group", "group_id", "group_name"),
    "service": ("dim_service", "service_id", "service_code"),
    "metric": ("dim_metric", "metric_id", "metric_name"),
}


def month_dimension(observations: DataFrame) -> DataFrame:
    """Distinct observed months as year, month and 'YYYY-MM'; gaps are not filled."""
    months = observations.select("year_month").distinct()
    return months.select(
        month_year(F.col("year_month")).alias("year"), month_number(F.col("year_month")).alias("month"), "year_month"
    )


def name_dimension(observations: DataFrame, column: str) -> DataFrame:
    """Distinct values of one label column, compared exactly."""
    return observations.select(column).distinct()


def service_dimension(spark: SparkSession, services: Sequence[tuple[str, str]] = SERVICES) -> DataFrame:
    """The configured services: every code appears, with or without data."""
    return spark.createDataFrame(list(services), "service_code string, service_name string")


class ResolvedFacts:
    """Facts with their four ids, null where a key was not found."""

    def __init__(self, facts: DataFrame):
        self.facts = facts

    def with_ids(self) -> DataFrame:
        """Every fact with its ids."""
        return self.facts

    def unresolved(self) -> DataFrame:
        """Per dimension: facts whose id is missing."""
        return unresolved_counts(self.facts)

    def numbered(self, start: int = 1) -> DataFrame:
        """The facts that have all ids, as rows of the fact table with ids from `start`."""
        ids = [id_col for _, id_col, _ in DIMENSIONS.values()]
        return assign_ids(self.facts.dropna(subset=ids).select(*ids, "value"), "fact_id", start=start)

    def id_uses(self) -> DataFrame:
        """How many of the `numbered` facts have each id: column_name, id and n."""
        ids = [id_col for _, id_col, _ in DIMENSIONS.values()]
        return stack_uses(self.facts.dropna(subset=ids).withColumn("n", F.lit(1)), ids)


@dataclass
class Star:
    """Dimensions and natural-key facts of one incoming batch."""

    dim_month: DataFrame
    dim_group: DataFrame
    dim_service: DataFrame
    dim_metric: DataFrame
    facts: DataFrame
    resolver: Callable[[dict[str, DataFrame]], ResolvedFacts] | None = None

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, DIMENSIONS[name][0])

    def resolve(self, maps: dict[str, DataFrame]) -> ResolvedFacts:
        """Facts with their four ids looked up in `maps` (see attach_ids).

        A batch that knows where its facts come from can supply a cheaper
        `resolver` with the same result.
        """
        return self.resolver(maps) if self.resolver else ResolvedFacts(materialize(attach_ids(self.facts, maps), "resolved"))

    def with_ids(self, maps: dict[str, DataFrame]) -> DataFrame:
        """Facts with their ids as one table; a miss gives null."""
        return self.resolver(maps).with_ids() if self.resolver else attach_ids(self.facts, maps)


def build_star(spark: SparkSession, observations: DataFrame, services=SERVICES) -> Star | None:
    """Split observations into four dimensions and natural-key facts.

    Returns None when there are no observations, which signals that nothing
    was transformed; facts are never deduplicated and null values stay.
    """
    if observations.isEmpty():
        return None
    return Star(
        dim_month=month_dimension(observations),
        dim_group=name_dimension(observations, "group_name"),
        dim_service=service_dimension(spark, services),
        dim_metric=name_dimension(observations, "metric_name"),
        facts=observations.select(*FACT_KEY_COLUMNS, "value"),
    )


def new_members(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Distinct incoming keys equal to no stored key; a stored null matches nothing."""
    keys = incoming.select(key).filter(F.col(key).isNotNull()).distinct()
    return keys.join(stored.select(key).filter(F.col(key).isNotNull()), key, "left_anti")


def next_members(
    incoming: DataFrame, stored: DataFrame, id_col: str, key: str, attrs: DataFrame | None = None
) -> DataFrame:
    """New members with ids after the largest stored id, in binary key order.

    `attrs` supplies further columns of a new member by key (a month's year
    and month, a service's configured name).
    """
    fresh = new_members(incoming, stored, key)
    start = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).first()[0]
    numbered = assign_ids(fresh, id_col, order_by=[key], start=start + 1)
    if attrs is not None:
        numbered = numbered.join(attrs, key, "left")
    return numbered


def upsert_dimension(
    incoming: DataFrame, stored: DataFrame, id_col: str, key: str, attrs: DataFrame | None = None
) -> DataFrame:
    """Stored rows unchanged plus the new members: the full key map after an insert."""
    fresh = next_members(incoming, stored, id_col, key, attrs)
    return stored.unionByName(fresh.select(*stored.columns))


def upsert_month(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Month dimension after inserting unseen months; year and month come from the key."""
    attrs = incoming.select("year_month").distinct()
    attrs = attrs.select(
        "year_month", month_year(F.col("year_month")).alias("year"), month_number(F.col("year_month")).alias("month")
    )
    return upsert_dimension(incoming, stored, "month_id", "year_month", attrs)


def upsert_service(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Service dimension after inserting configured services; a new row takes its configured name."""
    attrs = incoming.groupBy("service_code").agg(F.min("service_name").alias("service_name"))
    return upsert_dimension(incoming, stored, "service_id", "service_code", attrs)


def key_map(dimension: DataFrame, id_col: str, key: str) -> DataFrame:
    """One id per natural key: the largest, when a key is held by several ids."""
    return dimension.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(id_col).alias(id_col))


def attach_ids(facts: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Natural-key facts with the four ids looked up; a miss gives a null id.

    `maps` holds the full dimension tables by dimension name. Each is reduced
    to one row per key before the lookup, so a lookup never repeats a fact,
    and is broadcast after a size check, so the facts are not shuffled.
    """
    out = facts
    for name, (_, id_col, key) in DIMENSIONS.items():
        out = lookup_join(out, key_map(maps[name], id_col, key), key, "left")
    return out


def attach_names(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Facts with the four natural keys that their ids point to; an id without a dimension row gives null."""
    for name, (_, id_col, key) in DIMENSIONS.items():
        facts = lookup_join(facts, dimensions[name].select(id_col, key), id_col, "left")
    return facts


def drop_unresolved(facts_with_ids: DataFrame, dropped: Observation | None = None) -> DataFrame:
    """Facts with ids only, without those missing any id; a null value never drops a fact.

    The number dropped is counted in the same pass, as `n_dropped` of the observation.
    """
    ids = [id_col for _, id_col, _ in DIMENSIONS.values()]
    missing = F.greatest(*(F.col(c).isNull() for c in ids))
    facts = facts_with_ids.observe(dropped or Observation("unresolved facts"), F.count_if(missing).alias("n_dropped"))
    return facts.dropna(subset=ids).select(*ids, "value")


def unresolved_counts(facts_with_ids: DataFrame) -> DataFrame:
    """Per dimension: facts whose id is missing; a fact missing two ids counts in both."""
    counts = facts_with_ids.agg(
        *[F.count_if(F.col(id_col).isNull()).alias(name) for name, (_, id_col, _) in DIMENSIONS.items()]
    )
    return stack_missing(counts)


def stack_missing(counts: DataFrame) -> DataFrame:
    """One row per dimension from a row with a column per dimension."""
    stacked = ", ".join(f"'{name}', `{name}`" for name in DIMENSIONS)
    return counts.selectExpr(f"stack({len(DIMENSIONS)}, {stacked}) as (dimension, n_missing)")


def stack_uses(rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Per id column and id, the sum of `n` over the rows that have the id: column_name, id and n."""
    combined = rows.groupBy(*ids).agg(F.sum("n").alias("n"))
    pairs = ", ".join(f"'{c}', `{c}`" for c in ids)
    return combined.selectExpr("n", f"stack({len(ids)}, {pairs}) as (column_name, id)").groupBy("column_name", "id").agg(F.sum("n").alias("n"))
