"""Phrase mining against counts of every phrase as text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kpimart.llm.collocations import collocations

from .conftest import ODD


def brute_force(docs, least, best):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts.update((lang, tuple(words[k : k + n])) for k in range(len(words) - n + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    inside = {
        (lang, words[i:j])
        for (lang, words), a in counts.items() if a >= least
        for i in range(len(words)) for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and counts[lang, words[i:j]] == a
    }
    rows = []
    for lang, phrases in found.items():
        free = [p for p in sorted(phrases) if (lang, tuple(p[2].decode().split(" "))) not in inside]
        rows += [(lang, k, p.decode(), -a, l, r, totals[lang], -s) for k, (s, a, p, l, r) in enumerate(free[:best], 1)]
    return sorted(rows)


def texts():
    """Made-up texts in which some words go together."""
    pick = random.Random(5)
    words = ["The", "the", "of", "a", "b", "New York City", "ice  cream", "x.y", "é", "日本 語", "u\tv", "p q"]
    docs = [(pick.choice(["en", "fr", None, "und"]), " ".join(pick.choice(words) for _ in range(60)) + pick.choice(".\n!")) for _ in range(80)]
    return docs + [("en", t) for t in ODD] + [(None, None), ("zz", "one of a kind")] + [("en", "over and over again my friend, " * 30)] * 3


@pytest.mark.parametrize("bits", [64, 7])
def test_phrases_equal_a_plain_count(spark, bits):
    """With fingerprints of 7 bits nearly all phrases share theirs with others, which must not show."""
    docs = texts()
    table = spark.createDataFrame([(k, t, lang, 1) for k, (lang, t) in enumerate(docs)], "doc_id long, text string, lang string, n int")
    rows = collocations(table.repartition(3), least=6, best=40, bits=bits).collect()
    assert sorted(map(tuple, rows)) == brute_force(docs, 6, 40)


def test_no_phrases(documents):
    assert collocations(documents([])).collect() == collocations(documents([None, "", "a b c"])).collect() == []
