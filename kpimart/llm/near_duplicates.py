"""Near-duplicate documents: linked by the share of word shingles they have in common, grouped by reach."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import materialize
from ..sources.tables import read_table
from .components import connected_components
from .sketches import registers, similarity
from .words import LOWER, SPACED, grams, text_blocks

#: Bands of four registers. A pair of similarity 0.8 agrees in none of them once in 10**7 cases, one of 0.85 once in 10**10.
BANDS, ROWS = 32, 4
#: Up to so many documents a bucket compares all its pairs; larger ones are first narrowed down by rare shingles.
SMALL_BUCKET = 40
#: Counters that tell rare shingles from frequent ones; a power of two.
COUNTERS = 1 << 20


def near_duplicates(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of `least` or more.

    Words are runs without ASCII white space, with A to Z in lower case. A text
    of fewer than `words` words counts as one shingle; a null or empty one has
    none and is linked with nothing. Returns one row per row of `docs`: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether it is that one). Rows that repeat a doc_id share their component;
    a row without doc_id has none and is kept. Other columns of `docs` are ignored.

    Documents with equal sets form one class, which goes on as one document.
    Bands of register values put similar classes in common buckets. Every class
    is first compared with the smallest one of each of its buckets, which links
    large groups without comparing all their pairs; then every pair of a bucket
    that is still unconnected is. A pair is compared by its registers first and
    confirmed on the full sets.
    """
    sketches = materialize(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _sketch(batches, words), "doc_id long, n_shingles long, set_id binary, registers binary"
        ),
        "sketches",
    )
    classes = materialize(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")),
        "classes",
    )
    bands = classes.select("id", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "registers").select(
        "id", F.expr(f"xxhash64(band, substring(registers, band * {2 * ROWS} + 1, {2 * ROWS}))").alias("bucket")
    )
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("hub")).where("size > 1")
    members = materialize(lookup_join(bands, materialize(shared, "buckets"), "bucket", "inner"), "members")
    wanted = materialize(members.select("id").distinct(), "wanted")
    sets = materialize(
        lookup_join(docs.select(F.col("doc_id").alias("id"), "text"), wanted, "id", "left_semi").mapInArrow(
            lambda batches: _sets(batches, words), "id long, shingles array<long>"
        ),
        "sets",
    ).dropDuplicates(["id"])

    hubs = materialize(members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    links = materialize(_confirmed(hubs, classes, sets, least), "confirmed")
    grouped = members.join(connected_components(links), "id", "left").select(
        "id", "bucket", "size", F.coalesce("component", "id").alias("component")
    )
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    grouped = materialize(grouped.join(mixed.select("bucket"), "bucket", "left_semi"), "mixed")
    part = Fraction(str(least))
    # What two sets share ranks behind their first common shingle in both, and has to reach s / (1 + s) of both sizes.
    enough = F.expr(
        f"(least(x.n - x.rank, y.n - y.rank) + 1) * {part.numerator + part.denominator}L >= (x.n + y.n) * {part.numerator}L"
    )
    rest = _pairs(grouped.where(F.col("size") <= SMALL_BUCKET), "bucket").unionByName(
        _pairs(_rare_shingles(grouped.where(F.col("size") > SMALL_BUCKET), sets, least), "shingle", enough)
    )
    rest = materialize(rest.distinct().join(hubs, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(_confirmed(rest, classes, sets, least))

    found = sketches.join(classes.select("set_id", "id"), "set_id", "left").join(
        materialize(connected_components(links), "components"), "id", "left"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _pairs(members: DataFrame, key: str, further: Column | None = None) -> DataFrame:
    """Pairs of documents under a common key that no link connects yet and that meet a further condition."""
    together = F.expr(f"x.{key} = y.{key} and x.id < y.id and x.component <> y.component")
    if further is not None:
        together &= further
    return members.alias("x").join(members.alias("y"), together).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _rare_shingles(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of each document, as many as make sure that similar documents have one in common.

    Two sets of similarity s share at least s times the size of either, so when
    both are sorted alike, they meet within their first (1 - s) * size + 1
    shingles. Rare ones first, documents of a large group that differ by more
    than the allowed share have nothing in common there. Shingles are counted in
    a fixed number of counters: where some share one, the order is still the same
    for all documents, so no pair is lost.
    """
    ids = members.select("id", "component").distinct()
    large = materialize(sets.join(ids, "id").select("id", "component", "shingles"), "large")
    counts = large.select("shingles").mapInArrow(_count_shingles, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    times = np.zeros(COUNTERS, np.int64)
    times[counts["counter"].to_numpy()] = counts["n"].to_numpy()
    times = members.sparkSession.sparkContext.broadcast(times)
    part = Fraction(str(least))
    return large.mapInArrow(
        lambda batches: _rarest(batches, times.value, part), "id long, component long, shingle long, n long, rank long"
    )


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's documents fall to each counter."""
    times = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        times += np.bincount(batch.column(0).flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
    used = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(times[used])], ["counter", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], times: np.ndarray, least: Fraction) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            sizes, rare = [], []
            for shingles in part.column(2):
                members = shingles.values.to_numpy()
                sizes.append(len(members))
                order = np.lexsort((members, times[members & (COUNTERS - 1)]))
                rare.append(members[order[: len(members) - ceil(len(members) * least) + 1]])
            kept = [len(r) for r in rare]
            row = np.repeat(np.arange(len(rare)), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(row)),
                    part.column(1).take(pa.array(row)),
                    pa.array(np.concatenate(rare)),
                    pa.array(np.array(sizes, np.int64)[row]),
                    pa.array(np.concatenate([np.arange(1, k + 1) for k in kept])),
                ],
                ["id", "component", "shingle", "n", "rank"],
            )


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose registers make the similarity possible and whose full sets have it."""
    margin = 6 * sqrt(least * (1 - least) / (BANDS * ROWS))
    sides = [classes.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("registers").alias(f"r_{k}")) for k in "ab"]
    likely = pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(
        lambda batches: _likely(batches, least - margin), "a long, b long"
    )
    likely = materialize(likely, "likely")
    sides = [sets.select(F.col("id").alias(k), F.col("shingles").alias(f"s_{k}")) for k in "ab"]
    both = F.size(F.array_intersect("s_a", "s_b"))
    part = Fraction(str(least))
    return (
        likely.join(sides[0], "a")
        .join(sides[1], "b")
        .select("a", "b", both.alias("both"), (F.size("s_a") + F.size("s_b")).alias("sizes"))
        .where(F.expr(f"both * {part.denominator}L >= (sizes - both) * {part.numerator}L"))
        .select("a", "b")
    )


def _shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, block in text_blocks(texts):
        block = block.folded(LOWER)
        rows, starts, ends = block.runs(SPACED[block.data])
        hashes = block.hashes(starts, ends)
        first, shingles = grams(rows, hashes, words)
        cut = np.searchsorted(rows[first], np.arange(len(block) + 1))
        word = np.searchsorted(rows, np.arange(len(block) + 1))
        for k in range(len(block)):
            if cut[k] < cut[k + 1]:
                yield np.unique(shingles[cut[k] : cut[k + 1]])
            elif word[k] < word[k + 1]:
                n = word[k + 1] - word[k]
                yield grams(rows[word[k] : word[k + 1]], hashes[word[k] : word[k + 1]], n)[1] ^ np.uint64(n)
            else:
                yield np.empty(0, np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, sketch = [], [], []
        for members in _shingles(batch.column(1), words):
            sizes.append(len(members))
            ids.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
            sketch.append(registers(members, BANDS * ROWS).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(sketch, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "registers"],
        )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            members = [m.view(np.int64) for m in _shingles(part.column(1), words)]
            ends = np.concatenate(([0], np.cumsum([len(m) for m in members], dtype=np.int64)))
            values = pa.array(np.concatenate(members))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["id", "shingles"]
            )


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            part = batch.slice(first, 2000)
            column = dict(zip(part.schema.names, part.columns))
            a, b = (np.frombuffer(b"".join(column[k].to_pylist()), np.uint16).reshape(part.num_rows, -1) for k in ("r_a", "r_b"))
            sizes = [column[k].to_numpy(zero_copy_only=False).astype(float) for k in ("n_a", "n_b")]
            near = pa.array(similarity(a, b, *sizes) >= least)
            yield pa.RecordBatch.from_arrays([column["a"].filter(near), column["b"].filter(near)], ["a", "b"])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: sets of three-word shingles that are equal to 85 % or more."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, least=0.85)
