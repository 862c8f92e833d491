"""Phrases whose words occur together far more often than apart, mined from all texts of each language."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import materialize
from ..sources.tables import read_table
from .words import _ODD, LOWER, TextBlock, byte_table, mix, text_blocks

#: Longest phrase in words.
LONGEST = 5
#: A sieve has 2**27 places (16 MB) at every size of the corpus, dealt to tasks in ranges of 2**16.
SIEVE_BITS, RANGE_BITS = 27, 16
#: Bytes of text whose phrases are counted together before they leave a task.
BLOCK_BYTES = 1 << 20

#: Characters that end a piece of text, which no phrase crosses, and bytes that belong to words.
CUTS = byte_table((0x0A, 0x0D))
CUTS[np.frombuffer(b".,;:!?", np.uint8)] = True
WORDS = ~(CUTS | byte_table((0x20, 0x20), (0x09, 0x09)))

_COUNTS = "lang string, length int, fingerprint long, n long, check long, text_key long, first long"


class Phrases:
    """The fingerprints of all runs of words in some texts, by prefix polynomials over the words' hashes."""

    def __init__(self, block: TextBlock, langs: np.ndarray):
        self.block = block = block.folded(LOWER)
        self.rows, starts, ends = block.runs(WORDS[block.data])
        self.pieces = np.cumsum(CUTS[block.data])[starts] + self.rows
        self.first = np.arange(len(starts)) - np.searchsorted(self.rows, self.rows)
        hashes = block.hashes(starts, ends)
        self.seeds = mix(langs.astype(np.uint64) + _ODD)[self.rows]
        self.sums, self.down = _prefixes(hashes, _ODD)
        self.check_sums, self.check_down = _prefixes(mix(hashes), np.uint64(0xD1342543DE82EF95))

    def starts(self, n: int) -> np.ndarray:
        """First words of the runs of n words that lie in one piece."""
        count = max(0, len(self.pieces) - n + 1)
        return np.flatnonzero(self.pieces[:count] == self.pieces[n - 1 :]) if count else np.empty(0, np.int64)

    def fingerprints(self, first: np.ndarray, n: int) -> np.ndarray:
        """64-bit fingerprints of runs of n words, which differ between languages and lengths."""
        value = (self.sums[first + n] - self.sums[first]) * self.down[first]
        return mix(value + np.uint64(n) ^ self.seeds[first])

    def checks(self, first: np.ndarray, n: int) -> np.ndarray:
        """A second value of the same runs, to find different runs with equal fingerprints."""
        return mix((self.check_sums[first + n] - self.check_sums[first]) * self.check_down[first] ^ self.seeds[first])


def _prefixes(hashes: np.ndarray, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the hashes times rising powers of the base, and the inverse powers; all modulo 2**64."""
    up, down = (np.full(len(hashes) + 1, f, np.uint64) for f in (int(base), pow(int(base), -1, 1 << 64)))
    up[0] = down[0] = 1
    sums = np.cumsum(hashes * np.multiply.accumulate(up)[:-1], dtype=np.uint64)
    return np.concatenate((np.zeros(1, np.uint64), sums)), np.multiply.accumulate(down)


def _passes(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = (fingerprints >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)
    return (sieve[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _promising(phrases: Phrases, n: int, sieves: Sequence[Broadcast]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of n words, and their fingerprints, of which no part is known to be rare."""
    whole = np.ones(len(phrases.pieces) + 1, bool)
    for length in range(2, n + 1):
        first = phrases.starts(length)
        first = first[whole[first] & whole[first + 1]]
        prints = phrases.fingerprints(first, length)
        if length - 2 < len(sieves):
            kept = _passes(sieves[length - 2].value, prints)
            first, prints = first[kept], prints[kept]
        whole = np.zeros(len(whole), bool)
        whole[first] = True
    return first, prints


def _deal(batches: Iterator[pa.RecordBatch], n: int, sieves: Sequence[Broadcast], least: int) -> Iterator[pa.RecordBatch]:
    """The sieve places of all promising runs of n words, two bytes each, by range; none oftener than it takes to pass."""
    ranges = 1 << SIEVE_BITS - RANGE_BITS
    for batch in batches:
        langs = batch.column(0).to_numpy()
        for offset, block in text_blocks(batch.column(1), BLOCK_BYTES):
            _, prints = _promising(Phrases(block, langs[offset : offset + len(block)]), n, sieves)
            place = np.sort((prints >> np.uint64(64 - SIEVE_BITS)).astype(np.uint32))
            if len(place) > least:
                place = np.concatenate((place[:least], place[least:][place[least:] != place[:-least]]))
            cuts = np.searchsorted(place, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(RANGE_BITS))
            places = pa.Array.from_buffers(
                pa.binary(), ranges, [None, pa.py_buffer((2 * cuts).astype(np.int32)), pa.py_buffer(place.astype("<u2"))]
            )
            full = pa.array(np.diff(cuts) > 0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(ranges, dtype=np.int32)), places], ["range", "places"]).filter(full)


def _tally(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Which places of the ranges in this task were met `least` times or more, as bits."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, places in zip(batch.column(0).to_pylist(), batch.column(1)):
            if number not in counts:
                counts[number] = np.zeros(1 << RANGE_BITS, np.uint32)
            np.add.at(counts[number], np.frombuffer(places.as_buffer(), "<u2"), 1)
    bits = [np.packbits(c >= least, bitorder="little").tobytes() for c in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(bits, pa.binary())], ["range", "bits"])


def _sieve(texts: DataFrame, n: int, sieves: Sequence[Broadcast], least: int) -> Broadcast:
    """A bit for each place that runs of n words hit often enough; every frequent phrase passes, and few others do."""
    dealt = texts.select("lang_key", "text").mapInArrow(partial(_deal, n=n, sieves=sieves, least=least), "range int, places binary")
    tallied = dealt.repartition(64, "range").mapInArrow(partial(_tally, least=least), "range int, bits binary")
    sieve = np.zeros(1 << SIEVE_BITS - 3, np.uint8)
    size = 1 << RANGE_BITS - 3
    for row in tallied.collect():
        sieve[row["range"] * size : (row["range"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return texts.sparkSession.sparkContext.broadcast(sieve)


def _count(batches: Iterator[pa.RecordBatch], sieves: Sequence[Broadcast], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of words and promising phrases of a block of texts, each with a pointer to one of its occurrences.

    A row of length 0 holds the number of all words.
    """
    shift = np.uint64(64 - bits)
    for batch in batches:
        keys, text_keys = batch.column(0).to_numpy(), batch.column(3).to_numpy()
        for offset, block in text_blocks(batch.column(1), BLOCK_BYTES):
            phrases = Phrases(block, keys[offset : offset + len(block)])
            langs = batch.column(2).slice(offset, len(block))
            for n in range(LONGEST + 1):
                if n < 2:
                    first = phrases.starts(1)
                    prints = phrases.fingerprints(first, 1) if n else phrases.seeds
                else:
                    first, prints = _promising(phrases, n, sieves)
                checks = phrases.checks(first, n) if n else prints
                _, shown, count = np.unique(mix(checks + (prints >> shift) * _ODD), return_index=True, return_counts=True)
                rows = phrases.rows[first[shown]]
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.take(pa.array(rows)), pa.array(np.full(len(shown), n, np.int32)),
                        pa.array((prints[shown] >> shift).view(np.int64)), pa.array(count, pa.int64()), pa.array(checks[shown].view(np.int64)),
                        pa.array(text_keys[offset + rows]), pa.array(phrases.first[first[shown]]),
                    ],
                    ["lang", "length", "fingerprint", "n", "check", "text_key", "first"],
                )


def _words(text: str) -> list[bytes]:
    data = text.encode().lower()
    inside = np.concatenate(([False], WORDS[np.frombuffer(data, np.uint8)], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return [data[a:b] for a, b in zip(edges[::2], edges[1::2])]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text behind each pointer."""
    for batch in batches:
        langs, phrases, lengths, counts = [], [], [], []
        for text, pointers in zip(batch.column(0), batch.column(1)):
            words = _words(text.as_py())
            for p in pointers.as_py():
                langs.append(p["lang"])
                phrases.append(b" ".join(words[p["first"] : p["first"] + p["length"]]).decode())
                lengths.append(p["length"])
                counts.append(p["n"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(lengths, pa.int32()), pa.array(counts, pa.int64())],
            ["lang", "phrase", "length", "n"],
        )


def _spell(batches: Iterator[pa.RecordBatch], doubtful: set[tuple[str, int, int]], bits: int) -> Iterator[pa.RecordBatch]:
    """The phrases themselves wherever their language, length and fingerprint are among the doubtful ones."""
    wanted = [np.array([f for _, n, f in doubtful if n == length], np.int64) for length in range(LONGEST + 1)]
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for offset, block in text_blocks(batch.column(1), BLOCK_BYTES):
            phrases = Phrases(block, keys[offset : offset + len(block)])
            words: dict[int, list[bytes]] = {}
            found: list[tuple] = []
            for n in range(1, LONGEST + 1):
                first = phrases.starts(n)
                prints = (phrases.fingerprints(first, n) >> np.uint64(64 - bits)).view(np.int64)
                hits = np.flatnonzero(np.isin(prints, wanted[n]))
                for k, fingerprint in zip(first[hits], prints[hits].tolist()):
                    row = int(phrases.rows[k])
                    lang = batch.column(2)[offset + row].as_py()
                    if (lang, n, fingerprint) not in doubtful:
                        continue
                    if row not in words:
                        words[row] = _words(batch.column(1)[offset + row].as_py())
                    place = phrases.first[k]
                    found.append((lang, b" ".join(words[row][place : place + n]).decode(), n))
            langs, spelled, lengths = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(spelled, pa.string()), pa.array(lengths, pa.int32())], ["lang", "phrase", "length"]
            )


def frequent_phrases(docs: DataFrame, least: int = 100, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to five words that occur `least` times or more, and the number of words of each language.

    The first table has lang, phrase, length and n; the second lang and n_words.

    Rare phrases, by far the most, are sorted out first: for each length a sieve of
    fixed size counts the fingerprints of all phrases whose parts passed the sieves
    before, so it lets through all frequent phrases and few rare ones. Only what
    passes is counted exactly. A crowded sieve costs work, never a result.

    Phrases are counted by fingerprint, of which `bits` bits are used. A second
    value tells when different phrases share one; those are spelled out and counted
    by their text. The texts of all others are read at one of their occurrences.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumns({"lang_key": F.xxhash64("lang"), "text_key": F.xxhash64("text")})
    sieves: list[Broadcast] = []
    for n in range(2, LONGEST + 1):
        sieves.append(_sieve(texts, n, sieves, least))

    parts = texts.select("lang_key", "text", "lang", "text_key").mapInArrow(partial(_count, sieves=sieves, bits=bits), _COUNTS)
    pointer = F.struct("check", "text_key", "first")
    counted = parts.groupBy("lang", "length", "fingerprint").agg(
        F.sum("n").alias("n"), F.min(pointer).alias("pointer"), F.max("check").alias("last_check")
    )
    counted = materialize(counted.where((F.col("n") >= least) | (F.col("length") == 0)), "phrases")
    totals = counted.where("length = 0").select("lang", F.col("n").alias("n_words"))

    shared = F.col("pointer.check") != F.col("last_check")
    clear = counted.where((F.col("length") > 0) & ~shared)
    place = F.struct("lang", "length", "n", F.col("pointer.first").alias("first"))
    pointers = clear.groupBy(F.col("pointer.text_key").alias("text_key")).agg(F.collect_list(place).alias("pointers"))
    # Of all occurrences the one in the text with the lowest key is taken, so few texts are read.
    needed = lookup_join(texts.select("text_key", "text"), pointers.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])
    spelled = needed.join(pointers, "text_key").select("text", "pointers").mapInArrow(_read, "lang string, phrase string, length int, n long")

    # Chance alone gives one shared fingerprint in 10**9 phrases or so; the list is empty but for texts made to collide.
    doubtful = {tuple(r) for r in counted.where((F.col("length") > 0) & shared).select("lang", "length", "fingerprint").collect()}
    if doubtful:
        again = texts.select("lang_key", "text", "lang").mapInArrow(
            partial(_spell, doubtful=doubtful, bits=bits), "lang string, phrase string, length int"
        )
        recounted = again.groupBy("lang", "phrase", "length").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
        spelled = spelled.unionByName(recounted)
    return materialize(spelled, "phrases"), totals


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, bits: int = 64) -> DataFrame:
    """The `best` phrases of each language by how much oftener their words meet than chance would have it.

    Texts are taken with A to Z in lower case and cut at ASCII punctuation and line
    breaks; a null language is `und`, a null text is empty. A phrase has two to five
    words and occurs `least` times or more. With n words in the language, a phrase
    met a times whose two parts are met l and r times scores floor(1000 a n / (l r))
    at the cut where that is lowest. A phrase inside a longer one that is met as
    often is left out.

    Returns lang, rank, phrase, a, l, r, n and score. Ties go to the more frequent
    phrase, then to the first in binary order. Other columns of `docs` are ignored.
    """
    phrases, totals = frequent_phrases(docs, least, bits)
    candidates = phrases.where("length > 1").withColumn("words", F.split("phrase", " "))
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    known = phrases.select("lang", "phrase", "n")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    whole = lambda name: f"cast({name} as decimal(38,0))"
    score = F.expr(f"({whole('a')} * {whole('n')} * 1000) div ({whole('l')} * {whole('r')})")
    scored = lookup_join(cuts, totals.withColumnRenamed("n_words", "n"), "lang", "inner").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))

    longer = candidates.where("length > 2").select(
        "lang", F.col("n").alias("a"), F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words")))).alias("phrase")
    )
    free = lowest.select("lang", "phrase", "cut.*").join(longer.distinct(), ["lang", "phrase", "a"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return free.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
