"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from kpimart.llm.components import connected_components
from kpimart.llm.near_duplicates import near_duplicates

from .conftest import ODD, WORDS, prose


def brute_force(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g, k == g) for k, (s, g) in enumerate(zip(sets, group))}


def test_groups_equal_those_of_all_pairs(documents):
    pick = random.Random(3)
    texts = [*ODD, "Two WORDS", "one"]
    for family, copies in ((1, 70), (2, 12), (3, 2)):
        base = prose(family, 150).split()
        for _ in range(copies):
            changed = list(base)
            for _ in range(pick.randrange(12)):
                changed[pick.randrange(len(changed))] = pick.choice(WORDS)
            texts.append(" ".join(changed))
    texts += [prose(k, 40) for k in range(10, 30)]
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(documents(texts), words=3, least=0.85).collect()}
    assert got == brute_force(texts, 3, 85)


def test_no_documents(documents):
    assert near_duplicates(documents([])).collect() == []


def test_rows_without_an_id_are_kept(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == [(4, 2, 4, True), (4, 2, 4, True), (None, 2, None, True)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(1, 31)}, **{k: 100 for k in range(100, 120)}}
