"""Words of whole texts as arrays: splitting, counting and hashing without a Python object per word.

The operators that look at every word of a corpus run inside Arrow tasks on the
UTF-8 bytes of a text column. Bytes are classed through a 256-entry table, which
is exact for patterns that name ASCII characters only: every byte of a character
beyond ASCII is 0x80 or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words that ASCII white space separates.
SPACED = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of digits, lower-case letters and characters beyond ASCII.
ALNUM = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Bytes with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that near values become unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the odd base and of its inverse, modulo 2**64."""
    base = int(_ODD)
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class TextBlock:
    """The bytes of some whole texts, one after another, with the offsets where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def folded(self, table: np.ndarray) -> TextBlock:
        """The same texts with every byte replaced by its entry in the table."""
        return TextBlock(table[self.data], self.offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text carry the flag."""
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[self.offsets])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first byte and end of each longest run of flagged bytes; no run spans two texts."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return np.searchsorted(self.offsets, starts, "right") - 1, starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes, equal for equal bytes wherever they stand."""
        up, down = _powers(1 << max(20, int(len(self.data)).bit_length()))
        total = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)])))
        return mix((total[ends] - total[starts]) * down[starts])


def text_blocks(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, TextBlock]]:
    """Cut a text column into blocks of whole texts of about `size` bytes, each with its first row; null is empty.

    The size bounds the working memory, except that a longer text is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def grams(rows: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of n words that lies in one text."""
    count = max(0, len(rows) - n + 1)
    first = np.flatnonzero(rows[:count] == rows[n - 1 :]) if count else np.empty(0, np.int64)
    total = np.zeros(len(first), np.uint64)
    for k in range(n):
        total = total * _ODD + hashes[first + k]
    return first, mix(total)


def keyed(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that also tell the texts apart, for finding repeats inside each text."""
    return mix(hashes ^ mix(rows.astype(np.uint64) * _ODD + np.uint64(1)))


def release_memory() -> None:
    """Hand Arrow's unused memory back to the machine when a task ends, as its process waits for further tasks."""
    pa.default_memory_pool().release_unused()
