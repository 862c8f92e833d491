"""Integrity checks find every planted violation, and only those."""

from __future__ import annotations

import pytest

from kpimart.operators import checks as C


@pytest.fixture(scope="module")
def planted(spark):
    return {
        "dim_month": spark.createDataFrame(
            [(1, 2019, 1, "2019-01"), (2, 2019, 2, "2019-02")], "month_id bigint, year int, month int, year_month string"
        ),
        "dim_group": spark.createDataFrame(
            [(1, "OI"), (2, "CLARO"), (3, "OI"), (4, None)], "group_id bigint, group_name string"
        ),
        "dim_service": spark.createDataFrame(
            [(1, "SCM", "Banda Larga Fixa"), (2, "ABCDEFGHIJK", "Longa")],
            "service_id bigint, service_code string, service_name string",
        ),
        "dim_metric": spark.createDataFrame([(1, "M"), (2, "M ")], "metric_id bigint, metric_name string"),
        "fact_observation": spark.createDataFrame(
            [(1, 1, 1, 1, 1, 1.0), (2, None, 1, 1, 1, 2.0), (3, 2, 999, 1, 1, None), (3, 2, 2, 1, 1, 0.0)],
            "fact_id bigint, month_id bigint, group_id bigint, service_id bigint, metric_id bigint, value double",
        ),
    }


def test_unique(planted):
    got = sorted(tuple(r) for r in C.check_unique(planted).collect())
    assert got == [("dim_group", "group_name", "OI", 2), ("fact_observation", "fact_id", "3", 2)]


def test_not_null(planted):
    got = sorted(tuple(r) for r in C.check_not_null(planted).collect())
    assert got == [("dim_group", "group_name", 1), ("fact_observation", "month_id", 1)]


def test_foreign_keys(planted):
    assert [tuple(r) for r in C.check_foreign_keys(planted).collect()] == [(3, "group_id", 999)]


def test_lengths(planted):
    assert [tuple(r) for r in C.check_lengths(planted).collect()] == [("dim_service", "service_code", 2, 11)]


def test_integrity_report(planted):
    got = sorted(tuple(r) for r in C.integrity_report(planted).collect())
    assert got == [
        ("foreign_key", "fact_observation", 1),
        ("length", "dim_service", 1),
        ("not_null", "dim_group", 1),
        ("not_null", "fact_observation", 1),
        ("unique", "dim_group", 1),
        ("unique", "fact_observation", 1),
    ]


def test_stale_members_and_duplicate_grains(planted):
    stale = sorted(tuple(r) for r in C.stale_members(planted).collect())
    assert stale == [("dim_group", 3, "OI"), ("dim_group", 4, None), ("dim_metric", 2, "M "), ("dim_service", 2, "ABCDEFGHIJK")]
    grains = [tuple(r) for r in C.duplicate_grains(planted["fact_observation"]).collect()]
    assert grains == []


def test_value_profile(planted):
    prof = [tuple(r) for r in C.value_profile(planted["fact_observation"], planted["dim_metric"], planted["dim_service"]).collect()]
    assert prof == [(1, 1, 4, 1, 1, 0.0, 2.0, 1.0)]
