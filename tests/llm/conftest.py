"""Small documents for the corpus operators: made up, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = [f"w{k}" for k in range(300)]


def prose(seed: int, n: int) -> str:
    """Made-up text of n words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


ODD = [None, "", " ", "\n\n", "one", "two words", "é ü 日本 \U0001F600", "x" * 50_000, "a b " * 3_000]


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, with a column that an operator might also use for itself."""
    def build(texts):
        rows = [(k, text, "en", "spans") for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, spans string")
    return build
