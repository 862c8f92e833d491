"""Packing of tokenized documents into training sequences of a fixed length and of balanced cost."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tokens import token_ids, vocabulary_path
from .words import release_memory

#: Attention's share: a piece of n tokens costs n + n * n * ATTENTION.
ATTENTION = 1 / 4096
#: Tokens that a task packs together; each such window leaves less than one sequence of padding.
WINDOW_TOKENS = 1 << 20


def balance(lengths: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign documents to as few sequences as hold them: (document, start, length, sequence, offset) per piece.

    The costliest document goes first, always to the cheapest sequence with room
    for all of it. Where none has, the cheapest with any room takes what it can,
    and the rest of the document goes on.
    """
    count = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[document])
        while left:
            fits = room >= left
            sequence = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            size = min(left, int(room[sequence]))
            yield document, start, size, sequence, capacity - int(room[sequence])
            room[sequence] -= size
            cost[sequence] += size + size * size * ATTENTION
            start, left = start + size, left - size


def _pack(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    sequences = TaskContext.get().partitionId() << 32
    names: list = []
    ids: list[np.ndarray] = []
    size = 0

    def packed() -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(i) for i in ids])
        pieces = list(balance(lengths, capacity))
        for first in range(0, len(pieces), 4096):
            document, start, length, sequence, offset = np.array(pieces[first : first + 4096]).T
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[d] for d in document], pa.int64()),
                    *map(pa.array, (start, length, lengths[document], sequence + sequences, offset)),
                    pa.array([ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(document, start, length)], pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    for batch in batches:
        for name, document in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), path, end)):
            names.append(name)
            ids.append(document)
            size += len(document)
            if size >= WINDOW_TOKENS:
                yield from packed()
                sequences += -(-size // capacity)
                names, ids, size = [], [], 0
    if ids:
        yield from packed()
    names, ids = [], []
    release_memory()


def pack(docs: DataFrame, capacity: int = 2048, end: int = 1, tokenizers: str | None = None) -> DataFrame:
    """Cut tokenized documents into pieces and lay these into sequences of at most `capacity` tokens.

    Each document is its token ids followed by the id `end`; a null or empty text
    is that id alone. Returns one row per piece: doc_id, start (ids of the
    document before it), length, doc_tokens (ids of the whole document),
    sequence_id, offset (its place in the sequence, without gaps from 0) and ids
    (little-endian unsigned 32-bit). Every row of `docs` is packed, also one that
    repeats another or lacks its doc_id; other columns of `docs` are ignored.

    Each task packs its documents in windows of about a million tokens, so nothing
    is shuffled and less than 0.2 % is padding. `tokenizers` is the folder of the
    vocabulary on every machine.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pack, path=vocabulary_path(tokenizers), capacity=capacity, end=end),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
