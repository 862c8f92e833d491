"""Mart store and loads: stable ids over reloads, fact replacement, refusals and the report view."""

from __future__ import annotations

import tempfile
import threading

import pyarrow.parquet as pq
import pytest
from kpimart.operators import star as S
from kpimart.operators.keys import assign_ids
from kpimart.session import at_once

OBS = "year int, month int, year_month string, group_name string, service_code string, metric_name string, value double"


def _star(spark, rows):
    obs = spark.createDataFrame(rows, OBS)
    return S.build_star(spark, obs)


def _obs(group, value, ym="2019-01", metric="M"):
    return (int(ym[:4]), int(ym[5:]), ym, group, "SCM", metric, value)


def _groups(store):
    return sorted((r["group_name"], r["group_id"]) for r in store.read("dim_group").collect())


def test_assign_ids_consecutive_in_key_order_across_partitions(spark):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in range(500)], "k string").repartition(7)
    for limit in (10, 10_000):
        out = assign_ids(df, "id", order_by=["k"], start=11, small_limit=limit).collect()
        got = sorted((r["k"], r["id"]) for r in out)
        assert [i for _, i in got] == list(range(11, 511))
    unordered = assign_ids(df, "id").collect()
    assert sorted(r["id"] for r in unordered) == list(range(1, 501))


def test_small_jobs_run_side_by_side(spark):
    both = threading.Barrier(2, timeout=60)
    tasks = [lambda n=n: (both.wait(), spark.range(n).count())[1] for n in (3, 4)]
    assert at_once(spark, *tasks) == [3, 4]
