"""Curated figures, mixed units, download plans and a first load, on workbook rows that the tests make up."""

from __future__ import annotations

import datetime as dt

import pytest

from kpimart.operators import curation
from kpimart.operators.resources import download_plan
from kpimart.operators.reshape import month_cells
from kpimart.plans.ingest import IncomingBatch

METRIC = "Taxa de reclamações respondidas em até 5 dias úteis"
LISTING = "file_id bigint, folder string, file_name string, size_bytes bigint, modified_at timestamp, content_hash string"
ROWS = "file_id bigint, file_name string, sheet_idx int, row_idx int, cells array<struct<kind:string,text:string>>, error string"


@pytest.fixture
def workbooks(spark):
    """Workbooks from file id to their data rows: group, metric and one (kind, text) for each month of 2019."""
    def build(files):
        listing, rows = [], []
        for file_id, data in files.items():
            name = f"SCM-{file_id}.ods"
            listing.append((file_id, "landing", name, 1, dt.datetime(2020, 1, file_id), str(file_id)))
            width = max(len(r) for r in data) - 2
            header = [("string", "G"), ("string", "V"), *(("string", f"2019-{m:02d}") for m in range(1, width + 1))]
            rows.append((file_id, name, 0, 8, header, None))
            rows += [(file_id, name, 0, 9 + k, [("string", g), ("string", m), *cells], None) for k, (g, m, *cells) in enumerate(data)]
        return IncomingBatch(spark.createDataFrame(listing, LISTING), spark.createDataFrame(rows, ROWS))
    return build


def plain(x):
    return ("float", str(x))


def test_curated_figures_share_unit_and_spelling(workbooks):
    batch = workbooks({
        1: [("Açúcar  Net", METRIC, plain(80), plain(70)), ("OI", METRIC, plain(5), plain(6))],
        2: [("AÇÚCAR NET", METRIC.upper(), ("percentage", "0.9"), ("string", "0.5")), ("OI", METRIC, ("string", "0.25"), ("empty", None))],
        3: [("AÇÚCAR NET", METRIC, plain(1)), ("AÇÚCAR NET", METRIC, plain(2))],
    })
    cells = month_cells(batch.rows())
    maps = {c: curation.kept_spellings(cells, c) for c in ("group_name", "metric_name")}
    got = {tuple(r) for r in curation.curate(cells, batch.listing, maps).collect()}
    # The capital form of the group is used most; of file 3's two rows for one group the later one counts.
    assert got == {
        ("2019-01", "AÇÚCAR NET", "SCM", METRIC, 2.0, 3), ("2019-02", "AÇÚCAR NET", "SCM", METRIC, 50.0, 2),
        ("2019-01", "OI", "SCM", METRIC, 0.25, 2), ("2019-02", "OI", "SCM", METRIC, None, 2),
    }
    assert {tuple(r) for r in curation.mixed_units(cells).collect()} == set()  # fractions only under the name in capitals
    same_name = curation.mixed_units(month_cells(workbooks({
        1: [("A", "M", plain(80), plain(70))], 2: [("A", "M", ("percentage", "0.9"), ("percentage", "0.8")), ("A", "N", ("percentage", "1"))],
    }).rows())).collect()
    assert [(r["file_id"], r["metric_name"], r["n_fractions"], round(r["mean_fraction"], 9), r["mean_plain"]) for r in same_name] == [(2, "M", 2, 0.85, 75.0)]


def test_download_plan(spark):
    targets = spark.createDataFrame([("SCM", "2019"), ("SCM", "2019"), ("scm", "2019"), ("SMP", "2020"), ("SMP", "2021")], "service_code string, year string")
    present = spark.createDataFrame([("SCM", "2019")] * 2, "service_code string, year string")
    offered = spark.createDataFrame([("SCM", "2019", "/a"), ("SMP", "2020", "/b"), ("SMP", "2021", None)], "service_code string, year string, href string")
    assert sorted(map(tuple, download_plan(targets, present, offered).collect()), key=str) == [
        ("SCM", "2019", "present", None), ("SMP", "2020", "to_fetch", "/b"), ("SMP", "2021", "not_offered", None), ("scm", "2019", "not_offered", None),
    ]


def test_first_load_reads_headers_once(spark, workbooks):
    batch = workbooks({1: [("NOVAVOZ", METRIC, plain(50), plain(60)), ("g" * 256, METRIC, plain(1), plain(99))]})
    accepted = batch.without_long_names()
    assert accepted.file_headers() is batch.file_headers() and accepted.layouts is batch.layouts
    assert {r["group_name"] for r in accepted.observations().collect()} == {"NOVAVOZ"}
