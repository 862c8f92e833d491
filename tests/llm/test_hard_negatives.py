"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kpimart.llm import hard_negatives as H


def brute_force(rows, positives, negatives):
    usable = [
        (i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, label, a in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in usable if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [(-t, i) for t, i, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            out += [(anchor, positive, k, i, -s, t) for k, (t, i) in enumerate(near, 1)]
    return sorted(out)


def made_up_rows(n, width, seed=1):
    """Made-up vectors around a centre for each label, with odd rows among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width)) * 0.2
    rows = []
    for i in range(n):
        label = int(rng.integers(4))
        rows.append((i, [float(np.float32(x)) for x in centres[label] + rng.normal(size=width) * 0.1 + 0.05], label))
    rows[3], rows[10] = (3, None, 1), (10, rows[10][1], None)
    rows[20] = (20, [None, *rows[20][1][1:]], 2)
    rows[21], rows[22] = (21, [float("nan")] * width, 2), (22, [float("inf")] * width, 0)
    rows[30], rows[40], rows[41] = (30, [], 1), (40, rows[41][1], 2), (41, rows[41][1], 2)
    return rows


@pytest.mark.parametrize("width", [3, 40])
def test_equals_comparing_all(spark, width, monkeypatch):
    monkeypatch.setattr(H, "CELL_ROWS", 100)
    monkeypatch.setattr(H, "CELL_QUERIES", 10)
    rows = made_up_rows(400, width)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit(1))
    found = H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=6)
    expected = brute_force(rows, 3, 6)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


@pytest.mark.parametrize("few", [-1.0, 1.0])
def test_blocks_and_pairs_give_the_same(few, monkeypatch):
    """Whole blocks and single pairs are two ways to the same scores."""
    monkeypatch.setattr(H, "FEW", few)
    rng = np.random.default_rng(3)
    given, asked = rng.integers(-50, 50, (3000, 24)) + 20, rng.integers(-50, 50, (60, 24)) + 20
    labels = rng.integers(0, 3, 3060)
    rows = pa.table({"vec_id": np.arange(3000), "label": labels[:3000], "vector": pa.array(given.tolist())})
    queries = pa.table({
        "anchor_id": np.arange(60), "positive_id": np.arange(60), "label": labels[3000:], "vector": pa.array(asked.tolist()),
        "low": np.full(60, 2000), "high": np.full(60, 15000),
    })
    found = H._compare(queries, rows, False, 7).to_pylist()
    scores = asked @ given.T
    expected = []
    for k in range(60):
        fits = [(-s, i) for i, s in enumerate(scores[k]) if 2000 <= s <= 15000 and labels[i] != labels[3000 + k] and i != k]
        expected += [(k, i, -s) for s, i in sorted(fits)[:7]]
    assert [(r["anchor_id"], r["found_id"], r["score"]) for r in found] == expected


def test_bounds_hold():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 500, 21)) + 0.3
    exact = (a * b).sum(1)
    for segments in (1, 4, 16, 64):
        (am, ad), (bm, bd) = H.summaries(a, segments), H.summaries(b, segments)
        assert (np.abs(exact - (am * bm).sum(1)) <= (ad * bd).sum(1) + 1e-9).all()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert H.mine_hard_negatives(empty, F.lit(True)).collect() == []
    same = spark.createDataFrame([(k, [0.5], 1) for k in range(5)], empty.schema)
    assert H.mine_hard_negatives(same, F.lit(True)).collect() == []


def test_components_beyond_exact_scores_are_refused(spark):
    table = spark.createDataFrame([(0, [1e30], 1), (1, [1e30], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(Exception, match="too large"):
        H.mine_hard_negatives(table, F.lit(True)).collect()
