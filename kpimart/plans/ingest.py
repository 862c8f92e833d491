"""Ingest jobs: from the workbook listing and decoded sheet rows to observations."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FALLBACK_FOLDER, REPORT_METRIC
from ..operators import curation, reshape
from ..operators import report as R
from ..operators import star as S
from ..operators.joins import lookup_join, shipped
from ..operators.keys import assign_ids
from ..session import at_once, materialize
from ..sources import workbooks as W
from ..sources.tables import TableSet


@dataclass
class IncomingBatch:
    """The workbooks of one load: listing, sheet rows, used files and their headers.

    A load that adds to earlier ones names what they left: `loaded_months` and
    `loaded_rows` (see `sources.mart`). Earlier rows then take part with the months
    that are new to their service, without reading their files again.
    """

    listing: DataFrame
    sheet_rows: DataFrame
    fallback: str | None = FALLBACK_FOLDER
    skip_long_names: bool = False
    loaded_months: DataFrame | None = None
    loaded_rows: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "IncomingBatch":
        t = TableSet(spark, folder)
        return cls(t("workbook_files"), t("sheet_rows"))

    @cached_property
    def _headers(self) -> DataFrame:
        files = W.used_files(self.listing, self.sheet_rows, fallback=self.fallback)
        return materialize(W.file_headers(files, self.sheet_rows), "file-headers")

    def files(self) -> DataFrame:
        return self._headers.select("file_id", "file_name", "service_code")

    def file_headers(self) -> DataFrame:
        """The used files with their headers, found once per batch."""
        return self._headers

    def without_long_names(self) -> "IncomingBatch":
        """This batch without the rows whose names the mart can't hold; its headers aren't read again."""
        accepted = replace(self, skip_long_names=True)
        accepted._headers, accepted.layouts = self._headers, self.layouts
        return accepted

    def rows(self) -> DataFrame:
        """Data rows of the used files; with `skip_long_names`, without those whose names the mart can't hold."""
        rows = W.read_workbooks(self._headers, self.sheet_rows)
        return rows.where(~reshape.has_long_name()) if self.skip_long_names else rows

    @cached_property
    def layouts(self) -> DataFrame:
        """The different month columns of each service's files: layout_id, service_code and months."""
        different = self._headers.select("service_code", "months", F.lit(False).alias("loaded")).distinct()
        if self.loaded_months is not None:
            months = F.array_sort(F.array_distinct(F.flatten(F.collect_list("months"))))
            loaded = self.loaded_months.groupBy("service_code").agg(months.alias("months"))
            different = different.unionByName(loaded.withColumn("loaded", F.lit(True)))
        return materialize(assign_ids(different, "layout_id", order_by=["loaded", "service_code", "months"]), "layouts")

    def _value_rows(self, chosen: Column) -> DataFrame:
        """Rows for which `chosen` holds, as `reshape.value_rows` with their file and layout.

        Files have few layouts, so only small numbers are shipped per file, not its header.
        """
        layouts = self.layouts.where(~F.col("loaded")).drop("loaded")
        files = lookup_join(self._headers.select("file_id", "service_code", "months"), layouts, ["service_code", "months"], "inner")
        rows = lookup_join(W.data_rows(self.sheet_rows), files.select("file_id", "service_code", "layout_id"), "file_id", "inner")
        months = layouts.select("layout_id", "months")
        rows = lookup_join(rows.where(chosen), months, "layout_id", "inner", max_rows=reshape.HEADER_BROADCAST_ROWS)
        return reshape.value_rows(rows)

    @cached_property
    def own_values(self) -> DataFrame:
        """The files' data rows with their numbers, stored: all later steps read these and not the sheets' cells."""
        chosen = ~reshape.has_long_name() if self.skip_long_names else F.lit(True)
        return materialize(self._value_rows(chosen), "values", reshape.WIDE_FILE_ROWS)

    @cached_property
    def values(self) -> DataFrame:
        """The files' rows, and those earlier rows whose service has new months."""
        if self.loaded_rows is None:
            return self.own_values
        open_layouts = reshape.calendars(self.layouts).where(F.size("calendar") > 0).select("layout_id")
        layouts = self.layouts.where("loaded").join(open_layouts, "layout_id", "left_semi").select("layout_id", "service_code")
        rows = self.loaded_rows.join(F.broadcast(layouts), "service_code")
        rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_rows")))).drop("copy", "n_rows")
        return self.own_values.unionByName(rows.withColumn("vals", F.array().cast("array<double>")), allowMissingColumns=True)

    def left_for_later(self) -> dict[str, DataFrame]:
        """What later loads need of these files, as `loaded_months` and `loaded_rows`."""
        folders = self.listing.select("file_id", "folder")
        months = self._headers.join(folders, "file_id").select("folder", "service_code", F.array_compact("months").alias("months"))
        rows = self.own_values.groupBy("service_code", "group_name", "metric_name").agg(F.count(F.lit(1)).alias("n_rows"))
        return {"loaded_months": months.distinct(), "loaded_rows": rows}

    def long_named(self) -> DataFrame:
        """The observations whose group or metric name is too long for the mart."""
        return reshape.observations(self._value_rows(reshape.has_long_name()), reshape.calendars(self.layouts), ("file_id", "row_idx"))

    def observations(self, pad_months: bool = True, extra=()) -> DataFrame:
        """Long observations; with padding, each row gets every month of its service."""
        return reshape.observations(self.values, reshape.calendars(self.layouts, pad_months), extra)

    @cached_property
    def combinations(self) -> DataFrame:
        """How many rows (`n`) have each combination of layout, service, group and metric: names and ids are found and checked from these."""
        rows = self.values.groupBy("layout_id", "service_code", "group_name", "metric_name").agg(F.count(F.lit(1)).alias("n"))
        return materialize(rows, "combinations")

    @cached_property
    def _triples(self) -> DataFrame:
        with_months = reshape.service_months(self.layouts).select("service_code")
        kept = self.combinations.select("service_code", "group_name", "metric_name")
        return materialize(kept.join(F.broadcast(with_months), "service_code", "left_semi").distinct(), "labels")

    def label_triples(self) -> DataFrame:
        """Distinct (service, group, metric) of the rows that yield observations.

        A kept row yields observations exactly when its service has months, so
        these triples carry every group and metric of the observations. The
        distinct is reduced map-side and is small: groups x metrics x services.
        """
        return self._triples

    def dimensions(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Month, group, service and metric dimensions of the padded observations, without exploding them."""
        triples = self.label_triples()
        months = (
            reshape.service_months(self.layouts).join(triples.select("service_code").distinct(), "service_code", "left_semi")
            .select(F.explode("service_months").alias("year_month"))
            .distinct()
        )
        return {
            "month": materialize(S.month_dimension(months), "months"),
            "group": S.name_dimension(triples, "group_name"),
            "service": S.service_dimension(spark),
            "metric": S.name_dimension(triples, "metric_name"),
        }

    def resolved_facts(self, maps: dict[str, DataFrame]) -> reshape.WideFacts:
        """Facts with ids, looked up before the unpivot: once per data row, and once per layout for its months.

        The rows and columns are those of attach_ids over the observations.
        """
        rows, combinations = self.values, self.combinations
        found = {key: S.key_map(maps[name], id_col, key) for name, (_, id_col, key) in S.DIMENSIONS.items()}
        months = found.pop("year_month")
        for key, ids in zip(found, at_once(rows.sparkSession, *[partial(shipped, ids) for ids in found.values()])):
            rows, combinations = rows.join(ids, key, "left"), combinations.join(ids, key, "left")
        return reshape.WideFacts(rows, combinations, reshape.calendars(self.layouts), months)

    def star(self, spark: SparkSession, observations: DataFrame | None = None) -> S.Star | None:
        """The batch split into dimensions and natural-key facts; None when nothing is transformed."""
        d = self.dimensions(spark)
        if d["month"].isEmpty():
            return None
        obs = observations if observations is not None else self.observations()
        facts = obs.select(*S.FACT_KEY_COLUMNS, "value")
        resolver = None if observations is not None else self.resolved_facts
        return S.Star(d["month"], d["group"], d["service"], d["metric"], facts, resolver)


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks a load reads: landing folder, or the fallback when landing offers none."""
    return W.scan_workbooks(TableSet(spark, folder)("workbook_files"))


def classify_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned workbooks with their service code; names without a code are dropped."""
    files = W.classify_files(W.scan_workbooks(TableSet(spark, folder)("workbook_files")))
    return files.select("file_id", "file_name", "service_code")


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Status and data-row count of every scanned workbook."""
    b = IncomingBatch.from_folder(spark, folder)
    return W.ingest_report(b.listing, b.sheet_rows)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet data rows of the used workbooks with header, service and source file."""
    return IncomingBatch.from_folder(spark, folder).rows().drop("months")


def header_months(spark: SparkSession, folder: str) -> DataFrame:
    """Month columns of each used workbook's header."""
    b = IncomingBatch.from_folder(spark, folder)
    return W.month_columns(b.file_headers())


def build_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Long observations, each row padded to every month of its service."""
    return IncomingBatch.from_folder(spark, folder).observations()


def build_observations_unpadded(spark: SparkSession, folder: str) -> DataFrame:
    """Long observations limited to each row's own header months."""
    return IncomingBatch.from_folder(spark, folder).observations(pad_months=False)


def quarantine_bad_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Month cells with text that is not a finite plain number, with their location."""
    return reshape.bad_cells(IncomingBatch.from_folder(spark, folder).rows())


def mixed_unit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks that give a metric as fractions while others give plain numbers."""
    return curation.mixed_units(reshape.month_cells(IncomingBatch.from_folder(spark, folder).rows()))


def curated_figures(spark: SparkSession, folder: str) -> DataFrame:
    """One trusted figure per grain from all workbooks, stored as a table beside the maps of replaced names."""
    batch = IncomingBatch.from_folder(spark, folder)
    cells = reshape.month_cells(batch.rows())
    maps = {c: materialize(curation.kept_spellings(cells, c), f"{c}-spellings") for c in ("group_name", "metric_name")}
    return materialize(curation.curate(cells, batch.listing, maps), "curated-figures")


def duplicate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Listed workbooks whose content digest equals another file's."""
    return W.duplicate_workbooks(TableSet(spark, folder)("workbook_files"))


def variance_report_from_workbooks(spark: SparkSession, folder: str, metric: str = REPORT_METRIC) -> DataFrame:
    """The wide variance report computed from the incoming workbooks, without the mart."""
    return R.variance_report_from_observations(build_observations(spark, folder), metric)


def late_file_report(spark: SparkSession, folder: str, min_days: int = 365) -> DataFrame:
    """Used workbooks saved more than `min_days` after the month that follows their last data month."""
    b = IncomingBatch.from_folder(spark, folder)
    last = W.month_columns(b.file_headers()).groupBy("file_id").agg(F.max("year_month").alias("last_month"))
    files = b.listing.select("file_id", "file_name", "modified_at").join(last, "file_id")
    next_month = F.add_months(F.to_date(F.concat(F.col("last_month"), F.lit("-01"))), 1)
    next_start = F.make_timestamp(
        F.year(next_month), F.month(next_month), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    lag_seconds = F.unix_micros(F.col("modified_at")) / F.lit(1_000_000) - F.unix_seconds(next_start)
    lag_days = F.floor(lag_seconds / F.lit(86400)).cast("int")
    return (
        files.withColumn("lag_days", lag_days)
        .filter(F.col("lag_days") > min_days)
        .select("file_id", "file_name", "last_month", "modified_at", "lag_days")
    )


# Independent statements of the listing jobs in DuckDB SQL, over the tables
# registered as views under their own names; tests compare each job with its statement.
_NAMED = """named AS (
  SELECT file_id, folder, file_name FROM workbook_files
  WHERE NOT contains(file_name, '/') AND ends_with(file_name, '.ods') AND NOT starts_with(file_name, '.~')
), scanned AS (
  SELECT * FROM named
  WHERE folder = CASE WHEN EXISTS (SELECT 1 FROM named WHERE folder = 'landing') THEN 'landing' ELSE 'fallback' END
), coded AS (
  SELECT *, CASE WHEN contains(upper(file_name), 'SCM') THEN 'SCM' WHEN contains(upper(file_name), 'SMP') THEN 'SMP'
                 WHEN contains(upper(file_name), 'STFC') THEN 'STFC' END AS service_code
  FROM scanned
)"""

SCAN_WORKBOOKS_SQL = f"WITH {_NAMED} SELECT file_id, folder, file_name FROM scanned"

CLASSIFY_FILES_SQL = f"WITH {_NAMED} SELECT file_id, file_name, service_code FROM coded WHERE service_code IS NOT NULL"

INGEST_REPORT_SQL = f"""
WITH {_NAMED}, stats AS (
  SELECT file_id, COUNT(*) AS n_all, COUNT(*) FILTER (WHERE sheet_idx = 0 AND row_idx > 8) AS n_data,
         MIN(error) AS error
  FROM sheet_rows GROUP BY file_id
), s AS (
  SELECT c.file_id, c.file_name, c.service_code, st.n_all, st.n_data, st.error,
         CASE WHEN c.service_code IS NULL THEN 'unrecognised'
              WHEN st.error IS NOT NULL OR st.n_all IS NULL THEN 'unreadable' ELSE 'loaded' END AS status
  FROM coded c LEFT JOIN stats st USING (file_id)
)
SELECT file_id, file_name, service_code, status,
       CAST(CASE WHEN status = 'loaded' THEN n_data ELSE 0 END AS BIGINT) AS n_rows,
       CASE WHEN status = 'unreadable' THEN error END AS error
FROM s
"""

DUPLICATE_WORKBOOKS_SQL = """
SELECT content_hash, COUNT(*) AS n_files, MIN(file_id) AS first_file_id, list_sort(list(file_name)) AS file_names
FROM workbook_files GROUP BY content_hash HAVING COUNT(*) >= 2
"""
