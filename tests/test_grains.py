"""How observations are grouped: by numbers and by hashing, so that names and whole sorted copies don't travel."""

from __future__ import annotations

import re

import pytest

from kpimart.operators import curation, reshape
from kpimart.plans import analytics, upkeep
from kpimart.plans.ingest import IncomingBatch


def curated(spark, folder):
    batch = IncomingBatch.from_folder(spark, folder)
    cells = reshape.month_cells(batch.rows())
    return curation.curate(cells, batch.listing, {c: curation.kept_spellings(cells, c) for c in ("group_name", "metric_name")})


def plan(frame):
    return frame.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "simple")


@pytest.mark.parametrize(
    "query", [analytics.revised_values, analytics.latest_value_per_grain, upkeep.load_impact, curated]
)
def test_grains_travel_as_numbers(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "SortAggregate(key=[year_month" not in text
    assert not re.search(r"hashpartitioning\(year_month#\d+, (service_code#\d+, )?group_name#", text)


def test_months_are_parsed_once_for_a_service(spark, sf001):
    assert "substring(year_month" not in plan(IncomingBatch.from_folder(spark, sf001).observations())
