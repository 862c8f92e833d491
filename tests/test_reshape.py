"""Workbook rows to observations: a dirty sheet by hand, and a brute-force version over real tables."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kpimart.plans.ingest import IncomingBatch

LISTING = "file_id bigint, folder string, file_name string, size_bytes bigint, modified_at timestamp, content_hash string"
ROWS = "file_id bigint, file_name string, sheet_idx int, row_idx int, cells array<struct<kind:string,text:string>>, error string"


def s(t):
    return ("string", t)


def f(x):
    return ("float", str(x))


E = ("empty", None)


def _sheet(file_id, name, header, data, preamble=8):
    out = [(file_id, name, 0, i, [s("preamble")] if i % 2 == 0 else [], None) for i in range(preamble)]
    out.append((file_id, name, 0, preamble, header, None))
    out += [(file_id, name, 0, preamble + 1 + i, cells, None) for i, cells in enumerate(data)]
    return out


def _batch(spark, files, rows):
    import datetime as dt

    listing = spark.createDataFrame(
        [(fid, folder, name, 1, dt.datetime(2020, 1, 1), f"h{fid}") for fid, folder, name in files], LISTING
    )
    return IncomingBatch(listing, spark.createDataFrame(rows, ROWS))


def test_dirty_sheet(spark):
    header = [s("GRUPO ECONÔMICO"), s("VARIÁVEL"), s("2019-01"), s("2019-02"), s("2019-13"), s("Total")]
    data = [
        [s(" ALGAR "), s("M"), f(80), s("99.5"), f(1), f(180)],
        [s("CLARO"), s("M"), s("-"), s("1,5"), f(1), E],
        [E, s("M"), f(1), f(1), f(1), f(3)],
        [s("OI"), E, f(1), f(1), f(1), f(3)],
        header,
        [s("  "), s("M"), f(0), E, f(1), f(1)],
    ]
    rows = _sheet(1, "SCM2019.ods", header, data)
    files = [(1, "landing", "SCM2019.ods"), (2, "landing", "SCM2019.ODS"), (3, "landing", ".~SCM2019.ods"),
             (4, "landing", "sub/SCM.ods"), (5, "landing", "other.ods")]
    obs = _batch(spark, files, rows).observations()
    got = sorted((r["group_name"], r["year_month"], r["value"], r["service_code"], r["metric_name"], r["year"], r["month"])
                 for r in obs.collect())
    assert got == sorted([
        ("ALGAR", "2019-01", 80.0, "SCM", "M", 2019, 1), ("ALGAR", "2019-02", 99.5, "SCM", "M", 2019, 2),
        ("CLARO", "2019-01", None, "SCM", "M", 2019, 1), ("CLARO", "2019-02", None, "SCM", "M", 2019, 2),
        ("", "2019-01", 0.0, "SCM", "M", 2019, 1), ("", "2019-02", None, "SCM", "M", 2019, 2),
    ])


def test_padding_across_files_of_a_service(spark):
    h1 = [s("G"), s("V"), s("2018-12")]
    h2 = [s("G"), s("V"), ("date", "2019-01-01")]
    rows = _sheet(1, "SCM2018.ods", h1, [[s("A"), s("M"), f(1)]]) + _sheet(2, "SCM2019.ods", h2, [[s("B"), s("M"), f(2)]])
    b = _batch(spark, [(1, "landing", "SCM2018.ods"), (2, "landing", "SCM2019.ods")], rows)
    padded = sorted((r["group_name"], r["year_month"], r["value"]) for r in b.observations().collect())
    assert padded == [("A", "2018-12", 1.0), ("A", "2019-01", None), ("B", "2018-12", None), ("B", "2019-01", 2.0)]
    unpadded = sorted((r["group_name"], r["year_month"], r["value"]) for r in b.observations(pad_months=False).collect())
    assert unpadded == [("A", "2018-12", 1.0), ("B", "2019-01", 2.0)]


def test_repeated_month_uses_first_column_and_mixed_separators_load(spark):
    header = [s("G"), s("V"), s("2019-01"), s("2019/02"), s("2019-01")]
    rows = _sheet(1, "SMP.ods", header, [[s("A"), s("M"), f(1), f(2), f(3)]])
    b = _batch(spark, [(1, "landing", "STFC_SMP.ods")], rows)
    got = sorted((r["service_code"], r["year_month"], r["value"]) for r in b.observations().collect())
    assert got == [("SMP", "2019-01", 1.0), ("SMP", "2019-02", 2.0)]


def test_fallback_folder_only_when_landing_has_no_workbook(spark):
    rows = _sheet(1, "SCM.ods", [s("G"), s("V"), s("2019-01")], [[s("A"), s("M"), f(1)]])
    b = _batch(spark, [(1, "fallback", "SCM.ods"), (2, "landing", "notes.txt")], rows)
    assert [r["file_id"] for r in b.files().collect()] == [1]


# ---- brute force over the real tables ------------------------------------------------

CODES = ("SCM", "SMP", "STFC")
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _month(cell):
    kind, text = cell["kind"], cell["text"]
    if kind == "date" and text and re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}", text):
        return text[:7]
    if kind == "string" and text and re.fullmatch(r"[0-9]{4}[-/](0[1-9]|1[0-2])", text):
        return text.replace("/", "-")
    return None


def _value(cell):
    if cell is None:
        return None
    kind, text = cell["kind"], cell["text"]
    if text is None:
        return None
    if kind in ("float", "percentage"):
        v = float(text)
    elif kind == "string" and NUMBER.match(text.strip()):
        v = float(text.strip())
    else:
        return None
    return v if v == v and abs(v) != float("inf") else None


def _present(cell):
    return cell is not None and cell["kind"] != "empty" and cell["text"] is not None


def brute_observations(folder, pad=True):
    listing = pq.read_table(f"{folder}/workbook_files.parquet").to_pylist()
    sheet = pq.read_table(f"{folder}/sheet_rows.parquet").to_pylist()
    named = [r for r in listing if "/" not in r["file_name"] and r["file_name"].endswith(".ods")
             and not r["file_name"].startswith(".~")]
    chosen = [r for r in named if r["folder"] == "landing"] or [r for r in named if r["folder"] == "fallback"]
    bad = {r["file_id"] for r in sheet if r["error"] is not None}
    service = {}
    for r in chosen:
        code = next((c for c in CODES if c in r["file_name"].upper()), None)
        if code and r["file_id"] not in bad:
            service[r["file_id"]] = code
    headers = {r["file_id"]: r["cells"] for r in sheet if r["sheet_idx"] == 0 and r["row_idx"] == 8}
    months = {}
    for fid in service:
        pos = {}
        for i, c in enumerate(headers.get(fid, []) or []):
            m = _month(c) if i >= 2 else None
            if m and m not in pos:
                pos[m] = i
        months[fid] = pos
    per_service = {}
    for fid, code in service.items():
        per_service.setdefault(code, set()).update(months[fid])
    out = Counter()
    for r in sheet:
        fid = r["file_id"]
        if fid not in service or r["sheet_idx"] != 0 or r["row_idx"] is None or r["row_idx"] <= 8:
            continue
        cells = r["cells"] or []
        g = cells[0] if len(cells) > 0 else None
        m = cells[1] if len(cells) > 1 else None
        if not (_present(g) and _present(m)) or "GRUPO ECONÔMICO" in g["text"]:
            continue
        targets = per_service[service[fid]] if pad else months[fid].keys()
        for ym in targets:
            p = months[fid].get(ym)
            v = _value(cells[p]) if p is not None and p < len(cells) else None
            out[(int(ym[:4]), int(ym[5:]), ym, g["text"].strip(), service[fid], m["text"].strip(), v)] += 1
    return out


@pytest.mark.parametrize("pad", [True, False])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_observations_match_brute_force(spark, request, which, pad):
    folder = request.getfixturevalue(which)
    expected = brute_observations(folder, pad)
    got = Counter(tuple(r) for r in IncomingBatch.from_folder(spark, folder).observations(pad_months=pad).collect())
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_dimensions_equal_distinct_observations(spark, request, which):
    b = IncomingBatch.from_folder(spark, request.getfixturevalue(which))
    obs = b.observations()
    dims = b.dimensions(spark)
    assert sorted(tuple(r) for r in dims["month"].collect()) == sorted(
        tuple(r) for r in obs.select("year", "month", "year_month").distinct().collect()
    )
    for name, col in (("group", "group_name"), ("metric", "metric_name")):
        assert sorted(r[0] for r in dims[name].collect()) == sorted(r[0] for r in obs.select(col).distinct().collect())


def test_observations_do_not_read_the_sheets_again(spark, sf001):
    b = IncomingBatch.from_folder(spark, sf001)
    assert not any("sheet_rows" in path for path in b.observations().inputFiles())


def _brute_files(folder):
    listing = pq.read_table(f"{folder}/workbook_files.parquet").to_pylist()
    sheet = pq.read_table(f"{folder}/sheet_rows.parquet").to_pylist()
    named = [r for r in listing if "/" not in r["file_name"] and r["file_name"].endswith(".ods")
             and not r["file_name"].startswith(".~")]
    chosen = [r for r in named if r["folder"] == "landing"] or [r for r in named if r["folder"] == "fallback"]
    bad = {r["file_id"] for r in sheet if r["error"] is not None}
    used = {r["file_id"]: r for r in chosen if any(c in r["file_name"].upper() for c in CODES) and r["file_id"] not in bad}
    headers = {r["file_id"]: r["cells"] for r in sheet if r["sheet_idx"] == 0 and r["row_idx"] == 8}
    months = {}
    for fid in used:
        pos = {}
        for i, c in enumerate(headers.get(fid) or []):
            m = _month(c) if i >= 2 else None
            if m and m not in pos:
                pos[m] = i
        months[fid] = pos
    return used, months, sheet


def test_header_months_and_bad_cells_match_brute_force(spark, sf001):
    from kpimart.plans import ingest as jobs

    used, months, sheet = _brute_files(sf001)
    expected = sorted((fid, p, m) for fid, pos in months.items() for m, p in pos.items())
    assert sorted(tuple(r) for r in jobs.header_months(spark, sf001).collect()) == expected
    bad = []
    for r in sheet:
        fid = r["file_id"]
        if fid not in used or r["sheet_idx"] != 0 or r["row_idx"] is None or r["row_idx"] <= 8:
            continue
        cells = r["cells"] or []
        g = cells[0] if cells else None
        m = cells[1] if len(cells) > 1 else None
        if not (_present(g) and _present(m)) or "GRUPO ECONÔMICO" in g["text"]:
            continue
        for ym, p in months[fid].items():
            c = cells[p] if p < len(cells) else None
            if _present(c) and _value(c) is None:
                bad.append((fid, r["row_idx"], p, ym, g["text"].strip(), m["text"].strip(), c["kind"], c["text"]))
    assert sorted(tuple(r) for r in jobs.quarantine_bad_cells(spark, sf001).collect()) == sorted(bad)


def test_late_files_match_brute_force(spark, sf01):
    import datetime as dt

    from kpimart.plans import ingest as jobs

    used, months, _ = _brute_files(sf01)
    expected = []
    for fid, pos in months.items():
        if not pos:
            continue
        last = max(pos)
        y, mo = int(last[:4]), int(last[5:])
        start = dt.datetime(y + (mo == 12), mo % 12 + 1, 1, tzinfo=dt.timezone.utc)
        modified = used[fid]["modified_at"]
        modified = modified if modified.tzinfo else modified.replace(tzinfo=dt.timezone.utc)
        lag = (modified - start).total_seconds() // 86400
        if lag > 365:
            expected.append((fid, int(lag)))
    got = sorted((r["file_id"], r["lag_days"]) for r in jobs.late_file_report(spark, sf01).collect())
    assert got == sorted(expected) and got


def test_bad_files_are_reported_and_the_others_load(spark):
    from kpimart.sources import workbooks as W

    good = _sheet(1, "SCM2019.ods", [s("G"), s("V"), s("2019-01")], [[s("A"), s("M"), f(1)]])
    broken = [(2, "SMP_bad.ods", None, None, None, "not an archive")]  # made-up decode failure for the test
    files = [(1, "landing", "SCM2019.ods"), (2, "landing", "SMP_bad.ods"), (3, "landing", "other.ods"),
             (4, "landing", "STFC_empty.ods")]
    b = _batch(spark, files, good + broken)
    report = {r["file_id"]: (r["status"], r["n_rows"], r["error"]) for r in W.ingest_report(b.listing, b.sheet_rows).collect()}
    assert report == {
        1: ("loaded", 1, None),
        2: ("unreadable", 0, "not an archive"),
        3: ("unrecognised", 0, None),
        4: ("unreadable", 0, None),
    }
    assert [(r["group_name"], r["value"]) for r in b.observations().collect()] == [("A", 1.0)]
