"""Benchmark passages in training documents, found through a positional inverted index of the documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .words import ALNUM, LOWER, text_blocks

#: Words of one segment of the index; a segment is searched as a whole by one task.
SEGMENT_WORDS = 1 << 21
#: Bytes of benchmark texts that are looked up together; more are taken in turns.
BENCHMARK_BYTES = 1 << 24


class Phrases(NamedTuple):
    """Phrases of benchmark items: their item, and the terms of each as places in the sorted vocabulary."""

    vocabulary: np.ndarray
    items: list[str]
    phrases: list[tuple[int, np.ndarray]]


def benchmark_phrases(items: pa.Table, words: int) -> Phrases:
    """Every run of `words` words of each item; an item of fewer words, but not none, is one phrase."""
    hashes, names = [], []
    for first, block in text_blocks(items["text"]):
        block = block.folded(LOWER)
        rows, starts, ends = block.runs(ALNUM[block.data])
        cut = np.searchsorted(rows, np.arange(1, len(block)))
        hashes += np.split(block.hashes(starts, ends), cut)
        names += items["item_id"].slice(first, len(block)).to_pylist()
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
    phrases = {}
    for k, terms in enumerate(np.searchsorted(vocabulary, h) for h in hashes):
        for at in range(max(1, len(terms) - words + 1) if len(terms) else 0):
            phrase = terms[at : at + words]
            phrases[k, phrase.tobytes()] = (k, phrase)
    return Phrases(vocabulary, [n or "" for n in names], list(phrases.values()))


def build_index(docs: DataFrame, vocabulary: np.ndarray, gap: int) -> DataFrame:
    """Store where the terms of a vocabulary stand in the documents.

    The index consists of segments of about two million words. A segment has one
    row per term with the sorted positions of that term in all its documents, and
    one row without a term that lists the documents, the position where each
    begins and its number of words. `gap` positions stay free between documents.
    """
    terms = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return materialize(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _index(batches, terms.value, gap),
            "segment long, term long, positions array<int>, doc_ids array<long>, n_words array<int>",
        ),
        "postings",
    )


def _index(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray, gap: int) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    ids, begins, counts, terms, places = [], [], [], [], []
    base = 0

    def lists(values: list[np.ndarray], cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
        flat = np.concatenate(values) if values else np.empty(0)
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat, kind))

    def closed() -> pa.RecordBatch:
        term, place = np.concatenate(terms), np.concatenate(places)
        order = np.argsort(term, kind="stable")
        found, first = np.unique(term[order], return_index=True)
        n = len(found)
        none = np.append(np.zeros(n + 1, int), len(np.concatenate(counts)))
        owners = pa.ListArray.from_arrays(pa.array(none, pa.int32()), pa.concat_arrays(ids))
        cuts = np.concatenate((first, [len(term)], [len(term) + none[-1]]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(n + 1, segment)),
                pa.array([*found.tolist(), None], pa.int64()),
                lists([place[order], *begins], cuts, pa.int32()),
                owners,
                lists(counts, none, pa.int32()),
            ],
            ["segment", "term", "positions", "doc_ids", "n_words"],
        )

    for batch in batches:
        for row, block in text_blocks(batch.column(1)):
            block = block.folded(LOWER)
            rows, starts, ends = block.runs(ALNUM[block.data])
            hashes = block.hashes(starts, ends)
            count = np.bincount(rows, minlength=len(block))
            place = base + np.arange(len(rows)) + rows * gap
            term = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            known = vocabulary[term] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
            ids.append(batch.column(0).slice(row, len(block)))
            counts.append(count)
            begins.append(base + np.cumsum(count) - count + np.arange(len(block)) * gap)
            terms.append(term[known])
            places.append(place[known])
            base += len(rows) + len(block) * gap
            if base >= SEGMENT_WORDS:
                yield closed()
                segment += 1
                base = 0
                for part in (ids, begins, counts, terms, places):
                    part.clear()
    if ids:
        yield closed()


def _search(segment: pa.Table, wanted: Phrases, slop: int) -> pa.Table:
    """Where the phrases stand in one segment: stretches of words, joined where phrases of an item overlap."""
    postings, begins, owners = {}, np.empty(0, np.int64), []
    for term, positions, ids in zip(*(segment[k] for k in ("term", "positions", "doc_ids"))):
        values = positions.values.to_numpy(zero_copy_only=False).astype(np.int64)
        if term.is_valid:
            postings[term.as_py()] = values
        else:
            begins, owners = values, ids.values
    stretches: dict[int, list[np.ndarray]] = {}
    for item, terms in wanted.phrases:
        lists = [postings.get(t) for t in terms.tolist()]
        if any(x is None for x in lists):
            continue
        order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
        at = lists[order[0]] - order[0]
        for k in order[1:]:  # each further list only has to be looked up near what is left
            near = np.searchsorted(lists[k], at + k - slop)
            at = at[lists[k][np.minimum(near, len(lists[k]) - 1)] <= at + k + slop] if slop else at[
                lists[k][np.minimum(near, len(lists[k]) - 1)] == at + k
            ]
            if not len(at):
                break
        if len(at):
            stretches.setdefault(item, []).append(np.stack((at, at + len(terms))))
    found = []
    for item, parts in stretches.items():
        first, end = np.concatenate(parts, axis=1)
        order = np.argsort(first, kind="stable")
        first, end = first[order], np.maximum.accumulate(end[order])
        new = np.append(True, first[1:] > end[:-1])
        first, end = first[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
        doc = np.searchsorted(begins, np.maximum(first, 0), "right") - 1
        found.append((pa.array(doc), first - begins[doc], end - begins[doc], [wanted.items[item]] * len(doc)))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.string()), ("first", pa.int64()), ("end", pa.int64())])
    if not found:
        return schema.empty_table()
    doc = pa.concat_arrays([f[0] for f in found])
    return pa.table(
        [owners.take(doc), pa.array(sum((f[3] for f in found), []), pa.string()), *(np.concatenate([f[k] for f in found]) for k in (1, 2))],
        schema=schema,
    )


def _searcher(phrases: Broadcast, slop: int) -> Callable[[pa.Table], pa.Table]:
    return lambda segment: _search(segment, phrases.value, slop)


def find_passages(docs: DataFrame, benchmark: DataFrame, words: int = 10, slop: int = 0) -> DataFrame:
    """Find the passages that documents share with benchmark items.

    A passage is `words` consecutive words of an item, or all words of a shorter
    one. With a `slop`, each word may also stand so many places away from where
    the passage has it. Words consist of digits, letters and characters beyond
    ASCII, with A to Z in lower case. Returns one row per row of `docs`: doc_id,
    n_words, n_hit (words inside any passage), item_ids (sorted, without repeats)
    and passages (item_id, first word and end of each stretch). A null or empty
    text has no words; rows that repeat a doc_id share their passages. Other
    columns of both tables are ignored.

    The rarest term of a passage is looked up first, and the lists of the others
    are met with it in turn, offset by their place in the passage. Only the terms
    of the benchmark are indexed. A benchmark of over 16 MB is taken in parts.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BENCHMARK_BYTES
    sizes = found = None
    for part in range(parts):
        wanted = benchmark_phrases(items.where(F.pmod(F.hash("item_id", "text"), F.lit(parts)) == part).toArrow(), words)
        index = build_index(docs, wanted.vocabulary, words + slop + 1)
        if sizes is None:
            lists = index.where("term is null").select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("d"))
            sizes = lists.select(F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").cast("long").alias("n_words"))
        phrases = docs.sparkSession.sparkContext.broadcast(wanted)
        passages = index.groupBy("segment").applyInArrow(
            _searcher(phrases, slop), "doc_id long, item_id string, first long, end long"
        )
        found = passages if found is None else found.unionByName(passages)
    hits = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "end", "item_id"))).alias("passages"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    covered = F.expr(
        "aggregate(passages, struct(0L as n, 0L as upto), (a, p) -> struct("
        "a.n + greatest(0L, p.end - greatest(p.first, a.upto)) as n, greatest(a.upto, p.end) as upto), a -> a.n)"
    )
    hits = hits.select(F.col("doc_id").alias("hit_id"), "item_ids", "passages", covered.alias("n_hit"))
    return sizes.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "passages"
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many of their words, and of which items."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
