"""Workbooks through time, long series and stored summaries, each against a plain Python version on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from kpimart.operators.summaries import span_statistics, summarize_months

pick = random.Random(8)
GRAIN = "year_month string, group_name string, service_code string, metric_name string"


def saved(year, day=0):
    return dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


@pytest.fixture
def means(spark):
    rows = [
        (f"{m // 12}-{m % 12 + 1:02d}", g, None if pick.random() < 0.2 else round(pick.random() * 9, 2))
        for m in range(12 * 2018, 12 * 2021) if m % 12 != 7 for g in (1, 2, 3) if pick.random() < 0.6
    ]
    return rows, spark.createDataFrame(rows, "year_month string, group_id long, mean_value double")


def number(month):
    return int(month[:4]) * 12 + int(month[5:])


def test_spans_are_answered_from_summaries(spark):
    rows = [
        (f"{year}-{month:02d}", f"g{pick.randrange(300)}", service, "M", pick.choice([None, round(pick.gauss(50, 20), 1)]))
        for service, years in (("SCM", (2013, 2014, 2016)), ("SMP", (2015,))) for year in years for month in (1, 6) for _ in range(900)
    ]
    got = span_statistics(summarize_months(spark.createDataFrame(rows, f"{GRAIN}, value double"))).collect()
    assert len(got) == 7
    for service, first, last, n, groups, median in got:
        held = [r for r in rows if r[2] == service and first <= int(r[0][:4]) <= last and r[4] is not None]
        values = sorted(r[4] for r in held)
        assert n == len(held) and abs(groups - len({r[1] for r in held})) <= 0.05 * len({r[1] for r in held})
        below, upto = sum(v < median for v in values), sum(v <= median for v in values)
        assert below - 0.02 * n <= n / 2 <= upto + 0.02 * n
