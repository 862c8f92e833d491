"""Mixing sources to target weights: every source gets its share of blocks, shard by shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import materialize
from ..sources.tables import read_table
from .words import SPACED, text_blocks

#: Words of a block, the unit in which sources are apportioned, and blocks of a shard.
BLOCK_WORDS, SHARD_BLOCKS = 32, 1 << 15
#: A source is repeated so many times at most.
MOST_COPIES = 3
#: Documents of a source whose lengths one task adds up.
STRETCH = 100_000

_PIECE = pa.struct([("shard", pa.int64()), ("copy", pa.int32()), ("start", pa.int64()), ("n_words", pa.int64())])
_MIXED = (
    "doc_id long, source string, size long, source_size long, target double, "
    "pieces array<struct<shard:long,copy:int,start:long,n_words:long>>"
)


class Recipe(NamedTuple):
    """What each source gives: its name, words, target and number of blocks to take (repeats counted)."""

    names: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    quotas: np.ndarray


def share_out(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_COPIES) -> np.ndarray:
    """The words each source should give: the sum of all sizes, shared by weight.

    No source gives more than `most` times its own size; what exceeds that goes to the others by weight.
    """
    targets = np.zeros(len(sizes))
    free = np.asarray(sizes) > 0
    while free.any():
        level = (sizes.sum() - targets.sum()) / weights[free].sum() * weights
        full = free & (level > most * sizes)
        if not full.any():
            targets[free] = level[free]
            break
        targets[full] = most * sizes[full]
        free &= ~full
    return targets


def turns(source: np.ndarray, block: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The place of each source's nth block (from 0) in the order in which blocks of all sources are allocated.

    The next block always goes to the highest quotient of a target and the source's
    next odd number, as Sainte-Laguë has it; of equal ones the earlier source is first.
    Any run of places therefore holds the sources close to their weights.
    """
    cost = (2.0 * block + 1) / targets[source]
    place = np.zeros(len(cost), np.int64)
    for other in np.flatnonzero(targets):
        def earlier(n):
            theirs = (2.0 * n - 1) / targets[other]
            return (n > 0) & ((theirs < cost) | ((theirs == cost) & (other < source)))

        n = np.floor((cost * targets[other] + 1) / 2)
        n += earlier(n + 1)  # rounding may put the estimate one off
        n -= (n > 0) & ~earlier(n)
        place += np.where(source == other, block, n.astype(np.int64))
    return place


def _first_from(source: np.ndarray, low: np.ndarray, high: np.ndarray, place: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Each source's first block in [low, high) whose turn is `place` or later; `high` where there is none."""
    low, high = low.copy(), high.copy()
    while (low < high).any():
        middle = (low + high) // 2
        later = turns(source, middle, targets) >= place
        high = np.where((low < high) & later, middle, high)
        low = np.where((low < high) & ~later, middle + 1, low)
    return low


def recipe(names: Sequence[str | None], sizes: np.ndarray, weights: np.ndarray) -> Recipe:
    """Targets and quotas of blocks for sources of the given sizes."""
    targets = share_out(sizes, weights)
    total = np.full(len(sizes), round(sizes.sum() / BLOCK_WORDS))
    most = np.where(targets > 0, MOST_COPIES * -(-sizes // BLOCK_WORDS), 0)
    quotas = _first_from(np.arange(len(sizes)), np.zeros(len(sizes), np.int64), most, total, np.where(targets > 0, targets, 1.0))
    return Recipe(list(names), sizes, targets, quotas)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for _, block in text_blocks(batch.column(3)):
            rows, _, _ = block.runs(SPACED[block.data])
            counts.append(np.bincount(rows, minlength=len(block)))
        size = np.concatenate(counts) if counts else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(size, pa.int64())], ["doc_id", "source", "place", "size"])


def _choose(batches: Iterator[pa.RecordBatch], mix: Recipe, shard_blocks: int) -> Iterator[pa.RecordBatch]:
    """The pieces that the mix takes of each document, given where the document begins among its source's words."""
    number = {name: k for k, name in enumerate(mix.names)}
    for batch in batches:
        source = np.array([number[s] for s in batch.column(1).to_pylist()], np.int64)
        size, first = (batch.column(k).to_numpy() for k in (2, 3))
        found = [np.empty((5, 0), np.int64)]
        per_copy = -(-mix.sizes[source] // BLOCK_WORDS)
        for copy in range(MOST_COPIES):
            doc = np.flatnonzero(size > 0)
            skipped = copy * per_copy[doc]
            low = skipped + first[doc] // BLOCK_WORDS
            end = np.minimum(skipped + (first[doc] + size[doc] - 1) // BLOCK_WORDS + 1, mix.quotas[source[doc]])
            while len(doc := doc[keep := low < end]):
                low, end, skipped = low[keep], end[keep], skipped[keep]
                shard = turns(source[doc], low, mix.targets) // shard_blocks
                here = end.copy()
                split = turns(source[doc], end - 1, mix.targets) // shard_blocks > shard
                here[split] = _first_from(source[doc][split], low[split], end[split], (shard[split] + 1) * shard_blocks, mix.targets)
                start = np.maximum((low - skipped) * BLOCK_WORDS - first[doc], 0)
                stop = np.minimum((here - skipped) * BLOCK_WORDS - first[doc], size[doc])
                found.append(np.stack([doc, shard, np.full(len(doc), copy), start, stop - start]))
                low = here
        pieces = np.concatenate(found, axis=1)
        pieces = pieces[:, np.argsort(pieces[0], kind="stable")]
        offsets = np.searchsorted(pieces[0], np.arange(batch.num_rows + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(c).cast(f.type) for c, f in zip(pieces[1:], _PIECE)], fields=list(_PIECE))
        columns = [
            batch.column(0), batch.column(1), batch.column(2), pa.array(mix.sizes[source]), pa.array(mix.targets[source]),
            pa.ListArray.from_arrays(pa.array(offsets), values),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "size", "source_size", "target", "pieces"])


def mix_sources(
    docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], seed: int = 0, shard_blocks: int = SHARD_BLOCKS
) -> DataFrame:
    """Choose what a training mix takes of each document so that every source has its weight.

    `weigh` gives the weights of the sources, named in code point order with null
    last. The mix has as many words as all documents together. A source's target
    is its share by weight, but at most three times its own words; the others share
    the excess. Each source's documents follow one another in an order drawn by the
    seed and are cut into blocks of 32 words. Blocks are allocated by Sainte-Laguë's
    quotients, and every `shard_blocks` of them form a shard, so each shard alone has the
    weights too. A source that gives more than it has starts again from its first block.

    Returns one row per row of `docs`: doc_id, source, size (words without ASCII
    white space; 0 for a null or empty text), source_size, target, and the pieces
    taken: their shard, copy (0 to 2), first word and number of words. Equal rows
    may trade places, so the same documents and seed give the same rows. Other
    columns are ignored. One row per source, never more, comes to the driver.
    """
    drawn = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = materialize(
        docs.select("doc_id", "source", drawn.alias("place"), "text").mapInArrow(_sizes, "doc_id long, source string, place long, size long"),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).orderBy(F.col("source").asc_nulls_last())
    known = sources.collect()
    names = [r["source"] for r in known]
    mix = recipe(names, np.array([r["size"] for r in known], np.int64), np.array(weigh(names), float))

    # A source may hold most documents, so its running sum is taken in stretches, each after the sum of those before.
    stretches = 1 + sum(r["n"] for r in known) // STRETCH
    dealt = sized.withColumns({
        "home": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "stretch": F.pmod("place", F.lit(stretches)),
    })
    sums = dealt.groupBy("home", "stretch").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.partitionBy("home").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select("home", "stretch", F.coalesce(before, F.lit(0)).alias("before"))
    inside = Window.partitionBy("home", "stretch").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = lookup_join(dealt.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))), sums, ["home", "stretch"], "inner")
    return placed.select("doc_id", "source", "size", (F.col("before") + F.col("within")).alias("first")).mapInArrow(
        partial(_choose, mix=mix, shard_blocks=shard_blocks), _MIXED
    )


def five_two_one(names: Sequence[str | None]) -> list[float]:
    """Weights 5, 2 and 1, repeated over the sources in their order."""
    return [(5.0, 2.0, 1.0)[k % 3] for k in range(len(names))]


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all documents takes of each, with the target of its source."""
    mixed = mix_sources(read_table(spark, folder, "documents"), five_two_one)
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["n_words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
