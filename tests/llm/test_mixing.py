"""Source mixing against quotients allocated one by one, and against its own promises."""

from __future__ import annotations

import numpy as np
import pytest

from kpimart.llm import mixing as M

from .conftest import ODD, prose


def allocate(targets, n):
    """The sources of the first n blocks, each given to the highest quotient."""
    given, order = np.zeros(len(targets), int), []
    for _ in range(n):
        quotients = [t / (2 * g + 1) for t, g in zip(targets, given)]
        order.append(int(np.argmax(quotients)))
        given[order[-1]] += 1
    return order


@pytest.mark.parametrize("targets", [[5.0, 2.0, 1.0], [3.0, 3.0, 3.0], [1000.0, 1.0, 0.0, 7.0], [12.5]])
def test_turns_follow_the_highest_quotient(targets):
    order = allocate(targets, 200)
    given = [order[:k].count(s) for k, s in enumerate(order)]
    assert M.turns(np.array(order), np.array(given), np.array(targets)).tolist() == list(range(200))


def test_full_sources_leave_their_excess_to_the_others():
    sizes, weights = np.array([10, 1000, 1000, 0]), np.array([5.0, 2.0, 1.0, 5.0])
    targets = M.share_out(sizes, weights)
    assert targets.tolist() == pytest.approx([30, 1980 * 2 / 3, 1980 / 3, 0])


@pytest.fixture
def sources(spark):
    def build(rows):
        return spark.createDataFrame([(k, s, t, 1) for k, (s, t) in enumerate(rows)], "doc_id long, source string, text string, place int")
    return build


def test_mix_keeps_its_promises(sources, monkeypatch):
    monkeypatch.setattr(M, "STRETCH", 10)
    texts = [(None if k % 7 == 0 else f"s{k % 7 % 4}", prose(k, 50 + 13 * k)) for k in range(60)]
    texts += [("odd", t) for t in ODD] + [("tiny", "one two")] + [(None, None)]
    docs = sources(texts)
    rows = M.mix_sources(docs, M.five_two_one, seed=3, shard_blocks=20).collect()
    assert len(rows) == len(texts)
    sizes, targets, taken, shards = {}, {}, {}, {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]][1] or "").split())
        assert r["source"] == texts[r["doc_id"]][0]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        targets[r["source"]] = r["target"]
        spans = {}
        for p in r["pieces"]:
            assert p["n_words"] > 0
            spans.setdefault(p["copy"], []).append((p["start"], p["start"] + p["n_words"]))
            taken[r["source"]] = taken.get(r["source"], 0) + p["n_words"]
            shards[p["shard"]] = shards.get(p["shard"], 0) + p["n_words"]
        for copy in spans.values():  # the pieces of one copy never overlap
            copy.sort()
            assert copy[0][0] >= 0 and copy[-1][1] <= r["size"]
            assert all(a[1] <= b[0] for a, b in zip(copy, copy[1:]))
    assert all(r["source_size"] == sizes[r["source"]] for r in rows)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert abs(taken.get(source, 0) - target) <= 4 * M.BLOCK_WORDS
    full = [n for s, n in shards.items() if s < max(shards)]
    assert len(full) > 5 and max(full) <= 20 * M.BLOCK_WORDS and min(full) >= 14 * M.BLOCK_WORDS
    again = M.mix_sources(docs.repartition(5), M.five_two_one, seed=3, shard_blocks=20).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_nothing_to_mix(sources):
    assert M.mix_sources(sources([]), M.five_two_one).collect() == []
    assert [r["pieces"] for r in M.mix_sources(sources([("a", None), (None, "")]), M.five_two_one).collect()] == [[], []]


def test_repeated_rows_are_taken_alike(spark):
    docs = spark.createDataFrame([(1, "a", "x y z " * 30)] * 3 + [(None, None, "x " * 200)] * 2, "doc_id long, source string, text string")
    rows = M.mix_sources(docs, M.five_two_one).collect()
    assert sorted(r["size"] for r in rows) == [90, 90, 90, 200, 200]
    assert all(sum(p["n_words"] for p in r["pieces"]) <= 3 * r["size"] for r in rows)
