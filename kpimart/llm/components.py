"""Connected components of a large graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: one row (id, component) per id found in a link.

    `links` holds pairs (a, b) of ids in any order; ids without a link, or linked
    only to themselves, are not returned. Links are rewritten in turns: first
    each id hands its larger neighbours, then its smaller ones, to the smallest
    id it knows. The number of links never grows and the turns needed grow with
    the logarithm of the longest chain, so no component has to fit in one task.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        pairs = edges.join(lowest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("p"))
        edges = materialize(pairs.where("p.a <> p.m").select("p.a", F.col("p.m").alias("b")).distinct(), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _mark(edges: DataFrame) -> tuple:
    """Count and checksum of the links, which stay the same once every id is linked to its component's smallest."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
