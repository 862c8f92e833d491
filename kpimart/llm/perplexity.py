"""Quality rules: word and repetition counts of whole texts, and perplexity bands for each language.

Perplexity comes from a modified Kneser-Ney model of runs of characters. Spark
counts in how many texts each run occurs, so the model grows with the corpus. It is
stored as sorted arrays of packed runs, cut into ranges of fixed size. A task that
scores texts reads the ranges it needs and holds few of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import materialize
from ..sources.tables import read_table
from .stores import locate
from .words import LOWER, SPACED, TextBlock, byte_table, grams, keyed, release_memory, text_blocks

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Characters in the longest runs of the model, and bits of a character in a packed run.
ORDER, BITS = 5, 12
#: A document is outside its language's band when its log perplexity is so many spreads below or above the median.
BELOW, ABOVE = 16.0, 26.0
#: A short text's perplexity varies more: the band widens by this many characters over the text's length.
SHORT = 400.0
#: Spreads count as this much at least, for languages whose texts are nearly alike.
LEAST_SPREAD = 0.01
#: Bytes of text that are worked on together, runs that a task adds up before it sends them, and entries in a range of the model.
BLOCK_BYTES, HELD_RUNS, RANGE_ENTRIES = 1 << 19, 1 << 20, 1 << 19

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
#: Texts that the model and the bands learn from: they pass the rules and have at most one symbol in ten words.
_SOUND = f"not ({_FAILED}) and 10 * n_symbols <= n_words"

#: Upper case, digits and white space count as one letter, digit or space.
_FOLDED = LOWER.copy()
_FOLDED[0x30:0x3A] = 0x30
_FOLDED[0x09:0x0E] = 0x20
#: The bits that the first byte of a character gives to its code point.
_FIRST_BITS = np.array([b if b < 0x80 else b & 0x1F if b < 0xE0 else b & 0x0F if b < 0xF0 else b & 0x07 for b in range(256)], np.int64)


def _measures(block: TextBlock) -> list[np.ndarray]:
    """The rule counts of each text."""
    inside = SPACED[block.data]
    rows, starts, ends = block.runs(inside)
    chars = block.per_text(inside & ((block.data & 0xC0) != 0x80))
    hashes = block.hashes(starts, ends)
    first, windows = grams(rows, hashes, 8)
    covered = np.zeros(len(rows) + 1, np.int64)
    again = first[_repeated(keyed(rows[first], windows))]
    np.add.at(covered, again, 1)
    np.add.at(covered, again + 8, -1)
    repeated = np.bincount(rows[np.cumsum(covered)[:-1] > 0], minlength=len(block))

    line_rows, line_starts, line_ends = block.runs(~byte_table((10, 10))[block.data])
    words_before = np.concatenate(([0], np.cumsum(inside)))
    full = words_before[line_ends] > words_before[line_starts]
    lines = keyed(line_rows, block.hashes(line_starts, line_ends))[full]
    _, original = np.unique(lines, return_index=True)
    later = np.ones(len(lines), bool)
    later[original] = False

    return [
        np.bincount(rows, minlength=len(block)),
        chars,
        block.per_text(SYMBOLS[block.data]),
        np.bincount(line_rows[full][later], minlength=len(block)),
        repeated,
    ]


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(values)
    return np.isin(values, ordered[1:][ordered[1:] == ordered[:-1]])


def _runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text and packed characters of every run of `ORDER` characters in one text.

    A character has 12 bits: those up to U+0FFF are told apart, later ones share values.
    """
    data = _FOLDED[block.data]
    begins = (data & 0xC0) != 0x80
    at = np.flatnonzero(begins)
    size = np.diff(at, append=len(data))
    code = _FIRST_BITS[data[at]]
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        code[longer] = code[longer] << 6 | data[at[longer] + k] & 0x3F
    code = (code ^ (code >> BITS) * 0x9E5) & (1 << BITS) - 1
    rows = np.repeat(np.arange(len(block)), block.per_text(begins))
    count = max(0, len(code) - ORDER + 1)
    packed = np.zeros(count, np.int64)
    for k in range(ORDER):
        packed = packed << BITS | code[k : k + count]
    whole = rows[:count] == rows[len(rows) - count :]
    return rows[:count][whole], packed[whole]


def _add_up(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different runs in order, with the sums of their counts."""
    order = np.argsort(runs)
    runs, counts = runs[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1]))[: len(runs)])
    return runs[first], np.add.reduceat(counts, first) if len(first) else counts


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many sound texts of each language every run occurs, added up for many texts at a time."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def sums() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            runs, counts = _add_up(*(np.concatenate(p) for p in zip(*parts)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), lang)), pa.array(runs), pa.array(counts)], ["lang_key", "run", "n"])

    size = 0
    for batch in batches:
        langs = batch.column(0).to_numpy()
        for offset, block in text_blocks(batch.column(1), BLOCK_BYTES):
            n_words, _, n_symbols, _, n_repeat = _measures(block)
            sound = (n_words >= 20) & (100 * n_repeat <= 30 * n_words) & (10 * n_symbols <= n_words)
            rows, runs = _runs(block)
            here = langs[offset : offset + len(block)]
            ends = np.searchsorted(rows, np.arange(len(block) + 1))
            # Sorting text by text, then without their repeats, takes half the time of one sort that keeps the rows.
            for row in np.flatnonzero(sound):
                runs[ends[row] : ends[row + 1]].sort()
            new = sound[rows]
            new[1:] &= (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
            rows, runs = rows[new], runs[new]
            for lang in np.unique(here[sound]).tolist():
                run = np.sort(runs[(here == lang)[rows]])
                first = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))[: len(run)])
                part = run[first], np.diff(first, append=len(run))
                held.setdefault(lang, []).append(part)
                size += len(part[0])
        if size > HELD_RUNS:
            held = {lang: [_add_up(*(np.concatenate(p) for p in zip(*parts)))] for lang, parts in held.items()}
            size = sum(len(parts[0][0]) for parts in held.values())
            if size > HELD_RUNS // 2:
                yield from sums()
                held, size = {}, 0
    yield from sums()
    held.clear()
    release_memory()


def _share_key(order: Column | int, run: Column | np.ndarray):
    return run + order * (1 << ORDER * BITS)


def _weight_key(order: Column | int, context: Column | np.ndarray):
    return context + order * (1 << (ORDER - 1) * BITS) + (ORDER + 1) * (1 << ORDER * BITS)


def kneser_ney(counted: DataFrame) -> DataFrame:
    """A modified Kneser-Ney model from the counts `n` of the longest runs, by lang_key.

    Shorter runs count the different characters seen before them. Runs met once,
    twice and oftener lose a discount each, which their context gives to the next
    shorter runs. Returns lang_key, key and value: for each run its own share of the
    probability, and for each context the weight of the shorter runs.
    """
    longest = counted.select("lang_key", F.lit(ORDER).alias("size"), "run", "n")
    levels = [longest]
    for size in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy("lang_key", F.col("run").bitwiseAND((1 << size * BITS) - 1).alias("run")).agg(F.count(F.lit(1)).alias("n"))
        levels.append(materialize(shorter.select("lang_key", F.lit(size).alias("size"), "run", "n"), "runs"))
    runs = levels[0]
    for level in levels[1:]:
        runs = runs.unionByName(level)

    met = runs.groupBy("lang_key", "size").agg(*(F.count_if(F.col("n") == k).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)))
    # Where a small corpus lacks runs of some count, or the estimate leaves its range, half the count is taken off.
    estimate = lambda k: F.expr(f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})")
    discount = lambda k: F.when(estimate(k).between(0.01, k - 0.01), estimate(k)).otherwise(F.lit(k / 2))
    discounts = met.select(F.struct("lang_key", "size").alias("level"), *(discount(k).alias(f"d{k}") for k in (1, 2, 3)))
    lost = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    runs = lookup_join(runs.withColumn("level", F.struct("lang_key", "size")), discounts, "level", "inner").withColumn("lost", lost)
    context = Window.partitionBy("lang_key", "size", "context")
    runs = runs.withColumn("context", F.shiftright("run", BITS)).withColumns(
        {"total": F.sum("n").over(context), "given": F.sum("lost").over(context), "place": F.row_number().over(context.orderBy("run"))}
    )
    share = F.struct(_share_key(F.col("size").cast("long"), F.col("run")).alias("key"), ((F.col("n") - F.col("lost")) / F.col("total")).alias("value"))
    weight = F.struct(_weight_key(F.col("size").cast("long"), F.col("context")).alias("key"), (F.col("given") / F.col("total")).alias("value"))
    entries = F.when(F.col("place") == 1, F.array(share, weight)).otherwise(F.array(share))
    return runs.select("lang_key", F.inline(entries))


class ModelRange(NamedTuple):
    """A stored range of the model: one language's sorted keys from `first` to `last` in a file."""

    lang_key: int
    first: int
    last: int
    path: str


def _store(model: DataFrame) -> list[ModelRange]:
    """Write the model as sorted ranges of about equal size, and list them."""
    model = materialize(model, "model")
    ranges = 1 + model.count() // RANGE_ENTRIES
    ordered = materialize(model.repartitionByRange(ranges, "lang_key", "key").sortWithinPartitions("lang_key", "key"), "model")
    files = ordered.groupBy("lang_key", F.col("_metadata.file_path").alias("path")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    return [ModelRange(r["lang_key"], r["first"], r["last"], r["path"]) for r in files.collect()]


@lru_cache(maxsize=16)
def _read_range(part: ModelRange) -> tuple[np.ndarray, np.ndarray]:
    store, path = locate(part.path)
    table = pq.read_table(path, filesystem=store, columns=["key", "value"], filters=[("lang_key", "=", part.lang_key)])
    return table["key"].to_numpy(), table["value"].to_numpy()


def _look_up(model: list[ModelRange], keys: np.ndarray, missing: float) -> np.ndarray:
    """The model's values of rising keys."""
    found = np.full(len(keys), missing)
    for part in model:
        begin, end = np.searchsorted(keys, part.first), np.searchsorted(keys, part.last, "right")
        if begin < end:
            known, values = _read_range(part)
            place = np.searchsorted(known, keys[begin:end])
            found[begin:end] = np.where(known[place] == keys[begin:end], values[place], found[begin:end])
    return found


def _chances(model: list[ModelRange], runs: np.ndarray, size: int = ORDER) -> np.ndarray:
    """The probability of the last character of each run after the others; the runs differ and rise."""
    if size == 0:
        return np.full(len(runs), 2.0**-BITS)
    shorter, place = np.unique(runs & (1 << (size - 1) * BITS) - 1, return_inverse=True)
    weights = _look_up(model, _weight_key(size, runs >> BITS), 1.0)
    return _look_up(model, _share_key(size, runs), 0.0) + weights * _chances(model, shorter, size - 1)[place]


def _score(batches: Iterator[pa.RecordBatch], model: list[ModelRange]) -> Iterator[pa.RecordBatch]:
    """Rule counts and mean surprise of each text."""
    for batch in batches:
        langs = batch.column(2).to_numpy()
        for offset, block in text_blocks(batch.column(3), BLOCK_BYTES):
            counts = _measures(block)
            rows, runs = _runs(block)
            here = langs[offset : offset + len(block)]
            total = np.zeros(len(block))
            for lang in np.unique(here).tolist():
                chosen = (here == lang)[rows]
                different, place = np.unique(runs[chosen], return_inverse=True)
                surprise = -np.log(_chances([part for part in model if part.lang_key == lang], different))
                total += np.bincount(rows[chosen], surprise[place], len(block))
            n = np.bincount(rows, minlength=len(block))
            mean = np.divide(total, n, out=np.full(len(block), np.nan), where=n > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(offset, len(block)), batch.column(1).slice(offset, len(block)),
                    *(pa.array(c.astype(np.int64)) for c in counts), pa.array(mean, from_pandas=True),
                ],
                ["doc_id", "lang", *_COUNTS, "log_perplexity"],
            )
    # The worker may serve other jobs, which should find its memory free.
    _read_range.cache_clear()
    release_memory()


def _measure(docs: DataFrame) -> DataFrame:
    """Rule counts of each document, and its log perplexity under the model of its language."""
    texts = docs.select("doc_id", "lang", F.xxhash64("lang").alias("lang_key"), "text")
    learned = texts.select("lang_key", "text").mapInArrow(_learn, "lang_key long, run long, n long")
    # One text less: a text must not count as evidence for itself.
    counted = learned.groupBy("lang_key", "run").agg((F.sum("n") - 1).alias("n")).where("n > 0")
    model = _store(kneser_ney(materialize(counted, "runs")))
    schema = "doc_id long, lang string, " + ", ".join(f"{name} long" for name in _COUNTS) + ", log_perplexity double"
    return materialize(texts.mapInArrow(partial(_score, model=model), schema), "quality")


def quality(docs: DataFrame) -> DataFrame:
    """Measure every document by simple rules and by perplexity, and decide which to keep.

    Returns one row per row of `docs`: doc_id, lang, n_words, word_chars,
    n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words (words
    inside runs of eight that the text repeats), log_perplexity of its characters,
    base_failed (fewer than 20 words, or over 30 % repeated) and kept. Words are runs
    without ASCII white space; a null text is empty, and a text of fewer than five
    characters has no perplexity.

    The model learns from all texts that pass the rules and have at most one symbol
    in ten words. A run of characters counts once for each text but one, so no text
    is its own evidence. A language's band lies around the median of the same texts,
    with their quartiles as the measure of spread, so that junk neither teaches the
    model nor widens the band. A null language is one of its own. Other columns of
    `docs` are ignored.
    """
    measured = _measure(docs).withColumn("base_failed", F.expr(_FAILED))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q")
    bands = measured.where(_SOUND).groupBy(F.col("lang").alias("band")).agg(quartiles)
    away = F.expr(f"(log_perplexity - q[1]) / greatest((q[2] - q[0]) / 1.349 * sqrt(1 + {SHORT} / greatest(word_chars, 1)), {LEAST_SPREAD})")
    inside = F.coalesce(away.between(-BELOW, ABOVE), F.lit(True))
    return measured.join(bands, measured["lang"].eqNullSafe(bands["band"]), "left").select(
        *measured.columns, (~F.col("base_failed") & inside).alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, perplexity and verdict of every document."""
    return quality(read_table(spark, folder, "documents"))
