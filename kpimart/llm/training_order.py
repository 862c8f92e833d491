"""Tokenized text in its training order: shuffled once by a keyed permutation, then read in sequence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize, scratch_folder
from ..sources.tables import read_table
from .stores import existing_file, new_file
from .tokens import token_ids, vocabulary_path
from .words import mix

#: Sequences of one shard: 16 MB at 2048 tokens of two bytes.
SHARD_SEQUENCES = 4096
#: Stored sequences are compressed against a dictionary of so many bytes, cut from the first texts found.
DICTIONARY_BYTES, DICTIONARY_TEXTS = 1 << 16, 500


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each index below `size` in an order that the key determines; no two share one.

    Four Feistel rounds permute the smallest power of four that covers the size.
    What falls outside is permuted again until it lands inside.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    left = np.ones(len(out), bool)
    while left.any():
        high, low = out[left] >> np.uint64(half), out[left] & mask
        for turn in range(4):
            high, low = low, high ^ (mix(low + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        out[left] = (high << np.uint64(half)) | low
        left = out >= size
    return out.astype(np.int64)


def _short(ids: np.ndarray) -> np.ndarray:
    """Ids as unsigned 16-bit numbers; larger ones are refused rather than wrapped."""
    if ids.max(initial=0) > 0xFFFF:
        raise ValueError("the vocabulary has ids that don't fit in 16 bits")
    return ids.astype("<u2")


def _dictionary(docs: DataFrame, path: str, end: int) -> bytes:
    """Ids of a few texts, which make single sequences compress well. They change how much is stored, never what is read."""
    texts = docs.where("text <> ''").select(F.substring("text", 1, 2000).alias("text")).limit(DICTIONARY_TEXTS).toArrow()
    ids = [_short(i).tobytes() for i in token_ids(texts.column(0), path, end)]
    return b"".join(ids)[:DICTIONARY_BYTES]


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None


def _cut(batches: Iterator[pa.RecordBatch], path: str, length: int, end: int, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """Sequences of a task's texts, one text after another; the last one is filled up with the end id."""
    part, number = TaskContext.get().partitionId(), 0
    compress = zstandard.ZstdCompressor(level=6, dict_data=_shared(dictionary)).compress
    rest = np.empty(0, "<u2")
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            ids = token_ids(batch.column(0).slice(first, 500), path, end)
            rest = np.concatenate([rest, *(_short(i) for i in ids)])
            whole = len(rest) // length
            yield _numbered(part, number, [compress(s.tobytes()) for s in rest[: whole * length].reshape(-1, length)])
            number, rest = number + whole, rest[whole * length :]
    if len(rest):
        yield _numbered(part, number, [compress(np.append(rest, np.full(length - len(rest), end, "<u2")).tobytes())])


def _numbered(part: int, first: int, sequences: list[bytes]) -> pa.RecordBatch:
    number = np.arange(first, first + len(sequences))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(number), part, np.int32)), pa.array(number), pa.array(sequences, pa.binary())], ["part", "number", "sequence"]
    )


def _place(batches: Iterator[pa.RecordBatch], size: int, key: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slot = permute(batch.column(0).to_numpy(), size, key)
        shard = (slot // SHARD_SEQUENCES).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(slot), batch.column(1)], ["shard", "slot", "sequence"])


def _write(batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """Write the sorted sequences of one shard, each at its place times its size."""
    expand = zstandard.ZstdDecompressor(dict_data=_shared(dictionary)).decompress
    path = f"{folder}/{TaskContext.get().partitionId():06d}-{TaskContext.get().taskAttemptId()}.bin"
    first = count = 0
    with new_file(path) as out:
        for batch in batches:
            if not count and batch.num_rows:
                first = batch.column(0)[0].as_py()
            for sequence in batch.column(1):
                out.write(expand(sequence.as_py()))
            count += batch.num_rows
    if count:
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([first]), pa.array([count])], ["path", "first_slot", "n_sequences"])


def write_training_order(
    docs: DataFrame, folder: str, key: int = 0, length: int = 2048, end: int = 1, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize all texts into sequences of `length` ids and write them in shuffled order.

    Texts follow one another, each ended by the id `end`, and are cut every
    `length` ids; a null or empty text is that id alone. The key assigns each
    sequence a slot among all, and each file holds the next 4096 slots as unsigned
    16-bit ids without any header: slot s begins 2 * length * (s - first_slot)
    bytes into its file. Returns path, first_slot and n_sequences of each file.
    Files of failed tasks are not among them. Only `text` is read from `docs`.
    """
    path = vocabulary_path(tokenizers)
    dictionary = _dictionary(docs, path, end)
    cut = partial(_cut, path=path, length=length, end=end, dictionary=dictionary)
    sequences = materialize(docs.select("text").mapInArrow(cut, "part int, number long, sequence binary"), "sequences")
    counts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = materialize(counts.select("part", "n", F.coalesce(before, F.lit(0)).alias("before")), "parts")
    size = parts.agg(F.sum("n")).first()[0] or 0
    indexed = sequences.join(F.broadcast(parts), "part").select((F.col("before") + F.col("number")).alias("index"), "sequence")
    placed = indexed.mapInArrow(partial(_place, size=size, key=key), "shard int, slot long, sequence binary")
    shards = placed.repartitionById(max(1, -(-size // SHARD_SEQUENCES)), "shard").sortWithinPartitions("slot")
    return materialize(
        shards.select("slot", "sequence").mapInArrow(partial(_write, folder=folder, dictionary=dictionary), "path string, first_slot long, n_sequences long"), "shards"
    )


def _read(batches: Iterator[pa.RecordBatch], start: int, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first, count in zip(*(column.to_pylist() for column in batch.columns)):
            skipped = max(0, start - first)
            with existing_file(path, 2 * length * skipped) as file:
                for slot in range(first + skipped, first + count, 512):
                    ids = [file.read(2 * length) for _ in range(min(512, first + count - slot))]
                    yield pa.RecordBatch.from_arrays([pa.array(range(slot, slot + len(ids)), pa.int64()), pa.array(ids, pa.binary())], ["slot", "ids"])


def read_training_order(files: DataFrame, start: int = 0, length: int = 2048) -> DataFrame:
    """The sequences from slot `start` on, as rows of slot and ids; a stopped training run goes on where it was."""
    rest = files.where(F.col("first_slot") + F.col("n_sequences") > start).select("path", "first_slot", "n_sequences")
    return rest.repartition(max(1, rest.count()), "path").mapInArrow(partial(_read, start=start, length=length), "slot long, ids binary")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in training order and return each sequence's slot with a checksum of its ids."""
    files = write_training_order(read_table(spark, folder, "documents"), scratch_folder(spark, "training-order"))
    return read_training_order(files).select("slot", F.crc32("ids").alias("ids_crc32"))
