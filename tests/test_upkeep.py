"""Merging into a stored mart, repairing one, and previewing a load, on small marts that each test makes up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kpimart.operators import checks as C
from kpimart.operators.impact import load_impact

FIGURES = "year_month string, group_name string, service_code string, metric_name string, value double"
DIMENSIONS = {
    "dim_month": [(1, 2019, 5, "2019-05"), (2, 2019, 6, "2019-06"), (3, 2019, 7, "2019-07"), (9, 2019, 6, "2019-06")],
    "dim_group": [(1, "A"), (2, "B"), (3, "A"), (4, None)],
    "dim_service": [(1, "SCM", "Broadband"), (2, "SMP", "Mobile")],
    "dim_metric": [(1, "M")],
}
FACT_ROWS = [
    (1, 1, 1, 1, 1, 10.0), (2, 1, 3, 1, 1, 11.0), (3, 1, 2, 1, 1, None),
    (4, 2, 2, 1, 1, 20.0), (5, 9, 2, 1, 1, 21.0), (6, 3, 2, 1, 1, 30.0), (7, 3, 2, 1, 1, 30.0),
    (8, None, 2, 1, 1, 40.0), (9, 1, 99, 1, 1, 50.0), (10, 1, 4, 1, 1, 60.0),
]


def test_impact_equals_comparing_lists(spark):
    pick = random.Random(4)
    keys = [(f"2019-0{m}", g, s, "M") for m in (1, 2) for g in ("A", "B", "C", None) for s in ("SCM", "SMP")]
    sides = [[(*pick.choice(keys), pick.choice([1.0, 2.0, None])) for _ in range(25)] for _ in range(2)]
    sides = [side + [("2019-03", "A", "SCM", "M", v) for v in values] for side, values in zip(sides, ([1.0, 2.0, 2.0], [2.0, 1.0, 2.0]))]
    expected: dict[tuple, Counter] = {}
    for key in {r[:4] for side in sides for r in side if None not in r[:4]}:
        old, new = (sorted(r[4] for r in side if r[:4] == key and r[4] is not None) for side in sides)
        if old or new:
            kind = "same" if old == new else "added" if not old else "removed" if not new else "changed"
            expected.setdefault((key[2], key[0]), Counter())[kind] += 1
    got = load_impact(*(spark.createDataFrame(side, FIGURES).withColumn("same", F.lit(1)) for side in sides)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == {
        k: (c["added"], c["changed"], c["removed"], c["same"]) for k, c in expected.items()
    }
