"""Token counts of whole texts by a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
#: Stands for a space in the vocabulary's pieces.
SPACE = "▁"
#: How far a character without a piece scores below the worst piece.
UNKNOWN = 10.0
#: Words whose count is remembered at a time.
REMEMBERED = 1 << 19


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a vocabulary file, in the order of their ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]


class PieceCounter(dict):
    """The number of tokens of each word, found when the word is first asked for.

    A word is cut into the pieces with the best total score. Of cuts that score
    the same up to a place, the one with the longer last piece wins. A character
    that is no piece of its own becomes one token per byte.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self.count(SPACE + word)
        return count

    def count(self, text: str) -> int:
        """Tokens of one word as the vocabulary writes it."""
        score, tokens = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        matches = self.matches.iter(text)
        end, match = next(matches, (len(text), None))
        for at in range(len(text)):
            best, count, single = -np.inf, 0, False
            while end == at:
                size, value = match
                single = single or size == 1
                start = at + 1 - size
                value += score[start]
                # longer pieces come first, so that an equal score does not replace them
                if value > best:
                    best, count = value, tokens[start] + 1
                end, match = next(matches, (len(text), None))
            if not single and score[at] + self.unknown > best:
                best, count = score[at] + self.unknown, tokens[at] + len(text[at].encode())
            score[at + 1], tokens[at + 1] = best, count
        return tokens[-1]

    def total(self, text: str | None) -> int:
        """Tokens of a whole text; each space, or the sign that stands for one, begins a word."""
        return sum(map(self.__getitem__, text.replace(SPACE, " ").removeprefix(" ").split(" "))) if text else 0


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_pieces(path))


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in batches:
        counts = pa.array([counter.total(text.as_py()) for text in batch.column(1)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["doc_id", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Count the tokens of every text: one row (doc_id, n_tokens) per row of `docs`.

    A null or empty text has none. Rows without or with a repeated doc_id are
    counted like any other; other columns of `docs` are ignored. `tokenizers` is
    the folder of the vocabulary on every machine, by default the one that
    TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return docs.select("doc_id", "text").mapInArrow(partial(_count, path=path), "doc_id long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"))
