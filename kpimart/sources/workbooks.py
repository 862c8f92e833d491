"""Workbook listing and decoded sheet rows: which files a load uses, and their rows.

The listing has one row per file; sheet rows have one row per spreadsheet row
(`file_id, file_name, sheet_idx, row_idx, cells, error`). A file that could not
be decoded has a single row carrying the error. Per-file facts are computed by
one partial aggregation over the sheet rows, which reads only the small key
columns, so a hot file is reduced map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import FALLBACK_FOLDER, HEADER_ROW, LANDING_FOLDER, SERVICE_CODES
from ..functions import header_month
from ..operators.joins import lookup_join
from ..operators.partitioning import spread

# Used files whose headers are shipped to every task (about 1 KB each); a
# larger listing joins its rows by a shuffle on file_id instead.
FILE_BROADCAST_ROWS = 200_000


def workbook_name_ok(file_name: Column) -> Column:
    """A workbook name a load reads: directly in the folder, lower-case '.ods', not a lock file."""
    return ~file_name.contains("/") & file_name.endswith(".ods") & ~file_name.startswith(".~")


def service_of(file_name: Column, codes: Sequence[str] = SERVICE_CODES) -> Column:
    """First code, in the given order, found anywhere in the upper-cased name; else null."""
    upper = F.upper(file_name)
    out = None
    for code in codes:
        out = (F.when if out is None else out.when)(upper.contains(code), F.lit(code))
    return out


def scan_workbooks(
    listing: DataFrame, landing: str = LANDING_FOLDER, fallback: str | None = FALLBACK_FOLDER
) -> DataFrame:
    """Workbooks of the landing folder, or of the fallback folder when landing offers none.

    The choice needs one bounded action: whether any landing row passes the
    name tests (a LIMIT 1 probe of the listing). With `fallback=None` only the
    landing folder is read, as a stream of arrivals does.
    """
    named = listing.filter(workbook_name_ok(F.col("file_name")))
    in_landing = named.filter(F.col("folder") == landing)
    if fallback is None or not in_landing.isEmpty():
        chosen = in_landing
    else:
        chosen = named.filter(F.col("folder") == fallback)
    return chosen.select("file_id", "folder", "file_name")


def classify_files(files: DataFrame, codes: Sequence[str] = SERVICE_CODES) -> DataFrame:
    """Give each scanned workbook its service code; names with no known code are dropped."""
    return files.withColumn("service_code", service_of(F.col("file_name"), codes)).filter(
        F.col("service_code").isNotNull()
    )


def file_stats(sheet_rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Per file: number of sheet rows, of first-sheet data rows, and the decode error if any."""
    return sheet_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_sheet_rows"),
        F.count_if((F.col("sheet_idx") == 0) & (F.col("row_idx") > header_row)).alias("n_data_rows"),
        F.min("error").alias("error"),
    )


def ingest_report(
    listing: DataFrame,
    sheet_rows: DataFrame,
    codes: Sequence[str] = SERVICE_CODES,
    landing: str = LANDING_FOLDER,
    fallback: str = FALLBACK_FOLDER,
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """For every scanned workbook: loaded, skipped as unrecognised, or skipped as unreadable.

    A file is unreadable when any of its rows carries an error or it has no
    rows at all; a bad file never stops the others.
    """
    files = scan_workbooks(listing, landing, fallback).withColumn(
        "service_code", service_of(F.col("file_name"), codes)
    )
    joined = files.join(file_stats(sheet_rows, header_row), "file_id", "left")
    unreadable = F.col("error").isNotNull() | F.col("n_sheet_rows").isNull()
    status = (
        F.when(F.col("service_code").isNull(), F.lit("unrecognised"))
        .when(unreadable, F.lit("unreadable"))
        .otherwise(F.lit("loaded"))
    )
    return joined.select(
        "file_id",
        "file_name",
        "service_code",
        status.alias("status"),
        F.when(status == "loaded", F.col("n_data_rows")).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(status == "unreadable", F.col("error")).alias("error"),
    )


def used_files(
    listing: DataFrame,
    sheet_rows: DataFrame,
    codes: Sequence[str] = SERVICE_CODES,
    landing: str = LANDING_FOLDER,
    fallback: str | None = FALLBACK_FOLDER,
) -> DataFrame:
    """Recognised, readable workbooks of the landing folder: file_id, file_name, service_code.

    The fallback folder's are taken only when landing has none that is both
    recognised and readable. With `fallback=None` only landing is read.
    """
    bad = sheet_rows.filter(F.col("error").isNotNull()).select("file_id")
    named = listing.filter(workbook_name_ok(F.col("file_name"))).select("file_id", "folder", "file_name")
    good = classify_files(named, codes).join(bad, "file_id", "left_anti")
    chosen = good.filter(F.col("folder") == landing)
    if fallback is not None and chosen.isEmpty():
        chosen = good.filter(F.col("folder") == fallback)
    return chosen.select("file_id", "file_name", "service_code")


def with_months(headers: DataFrame) -> DataFrame:
    """Add `months`, as long as the header: the 'YYYY-MM' of each month column, null elsewhere.

    Positions 0 and 1 hold the group and metric labels and are never months;
    when a month occurs twice, only its first position keeps it. The parsed cells
    are a column of their own, or they would be parsed again for every position.
    """
    parsed = headers.withColumn("parsed", F.transform("header", lambda c, i: F.when(i >= 2, header_month(c))))
    first = F.transform("parsed", lambda m, i: F.when(F.array_position(F.col("parsed"), m) == i + 1, m))
    return parsed.withColumn("months", first).drop("parsed")


def file_headers(
    files: DataFrame, sheet_rows: DataFrame, header_row: int = HEADER_ROW
) -> DataFrame:
    """Used files with their header row (empty when missing) and its month positions."""
    headers = (
        sheet_rows.filter((F.col("sheet_idx") == 0) & (F.col("row_idx") == header_row))
        .groupBy("file_id")
        .agg(F.any_value("cells").alias("header"))
    )
    out = files.join(headers, "file_id", "left").withColumn(
        "header", F.coalesce(F.col("header"), F.array().cast("array<struct<kind:string,text:string>>"))
    )
    return with_months(out)


def data_rows(sheet_rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """First-sheet rows below the header: file_id, row_idx and cells, spread over all cores."""
    below = (F.col("sheet_idx") == 0) & (F.col("row_idx") > header_row)
    return spread(sheet_rows.filter(below).select("file_id", "row_idx", "cells"))


def read_workbooks(info: DataFrame, sheet_rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """First-sheet data rows of the used files, each with its file's header (`info`, as file_headers gives it).

    Rows above the header are discarded; blank rows are kept. The one-row-
    per-file header table is broadcast when the number of files is within a
    checked bound; past it the join is a shuffle on file_id, where adaptive
    execution splits a very large file across tasks. A scan with fewer
    splits than cores is spread first, so the unpivot that follows runs on
    every core.
    """
    return lookup_join(data_rows(sheet_rows, header_row), info, "file_id", "inner", max_rows=FILE_BROADCAST_ROWS).select(
        "file_id", "file_name", "service_code", "row_idx", "cells", "header", "months"
    )


def month_columns(info: DataFrame) -> DataFrame:
    """One row per month column of each used file's header (as file_headers gives it): file_id, pos, year_month."""
    return (
        info.select("file_id", F.posexplode("months").alias("pos", "year_month"))
        .filter(F.col("year_month").isNotNull())
        .select("file_id", F.col("pos").cast("int").alias("pos"), "year_month")
    )


def duplicate_workbooks(listing: DataFrame) -> DataFrame:
    """Content digests held by two or more listed files, with their names in binary order."""
    return (
        listing.groupBy("content_hash")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("file_id").alias("first_file_id"),
            F.array_sort(F.collect_list("file_name")).alias("file_names"),
        )
        .filter(F.col("n_files") >= 2)
    )
