"""Variance report: a hand-worked case and an independent SQL statement of the same report."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import Observation
from kpimart.operators.star import drop_unresolved
from kpimart.plans import report as jobs

TARGET = "Taxa de reclamações respondidas em até 5 dias úteis"
GROUPS = ("ALGAR", "CLARO", "OI", "VIVO")


@pytest.fixture(scope="module")
def small_mart(spark):
    months = ["2019-01", "2019-02", "2019-03", "2019-05"]
    dim_month = spark.createDataFrame(
        [(i + 1, 2019, int(m[5:]), m) for i, m in enumerate(months)],
        "month_id bigint, year int, month int, year_month string",
    )
    dim_group = spark.createDataFrame(
        [(1, "ALGAR"), (2, "CLARO"), (3, "OI"), (4, "ACME")], "group_id bigint, group_name string"
    )
    dim_metric = spark.createDataFrame([(1, TARGET), (2, "Outra métrica")], "metric_id bigint, metric_name string")
    # (group, service, values for 2019-01, -02, -03, -05); "-" means no fact row at all.
    table = [
        (1, 1, [80, 99, 99, 49.5]),
        (1, 2, [100, None, "-", "-"]),
        (2, 2, [50, "-", 75, 75]),
        (3, 3, [0, 40, None, 60]),
        (4, 1, [60, 71, 66, 55.5]),
    ]
    facts = []
    for group, service, values in table:
        for month_id, v in enumerate(values, start=1):
            if v == "-":
                continue
            facts.append((len(facts) + 1, month_id, group, service, 1, None if v is None else float(v)))
            facts.append((len(facts) + 1, month_id, group, service, 2, 1000.0))
    fact = spark.createDataFrame(
        facts, "fact_id bigint, month_id bigint, group_id bigint, service_id bigint, metric_id bigint, value double"
    )
    return fact, dim_metric, dim_month, dim_group


def _duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("fact_observation", "dim_metric", "dim_month", "dim_group"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def test_only_per_month_rows_reach_a_single_partition(spark, sf001):
    """Every exchange to a single partition is fed by an aggregate keyed by month alone."""
    import re

    df = jobs.variance_report(spark, sf001)
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        below = next(line for line in lines[i + 1:] if "HashAggregate" in line or "Scan" in line)
        assert re.search(r"HashAggregate\(keys=\[year_month#\d+\]", below), below


def test_dropped_facts_are_counted_beside_the_rows(spark):
    rows = [(1, 1, 1, 1, 5.0), (1, 1, 1, 1, None), (None, 1, 1, 1, 5.0), (1, None, 1, None, 5.0)]
    facts = spark.createDataFrame(rows, "month_id bigint, group_id bigint, service_id bigint, metric_id bigint, value double")
    dropped = Observation()
    assert [tuple(r) for r in drop_unresolved(facts, dropped).collect()] == rows[:2]
    assert dropped.get == {"n_dropped": 2}
