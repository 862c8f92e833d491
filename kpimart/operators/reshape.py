"""Wide sheets to long observations.

Each kept data row of a workbook becomes one observation per month column.
With padding (the default), a row gets every month seen in any used file of
its service, and months its own sheet lacks are null: the behaviour of
stacking a service's sheets before unpivoting. Without padding, a row gets
only its own header's months.

The unpivot is an `explode` over a per-row array, so it streams inside a task
with no shuffle. The per-service month list is one row per service code, a
size fixed by the configured codes, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import HEADER_MARKER, LENGTH_LIMITS
from ..functions import cell_present, cell_value, cell_values, month_number, month_year, strip_unicode
from ..session import materialize
from .joins import lookup_join
from .star import DIMENSIONS, FACT_KEY_COLUMNS, ResolvedFacts, stack_missing, stack_uses

# Different headers whose month places are shipped to every task (about 1 KB each); beyond that, rows are shuffled to them.
HEADER_BROADCAST_ROWS = 100_000

# Each row becomes over a hundred facts: small files deal them evenly to the tasks that read them.
WIDE_FILE_ROWS = 200_000


def keep_data_rows(rows: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Rows with a group and a metric cell, minus repeated header rows.

    A cell counts when it exists, is not of kind 'empty' and has text; the
    marker test is on the raw group text, case-sensitive. Labels are then
    stripped of white space at both ends only, so a whitespace-only group
    survives as ''.
    """
    group_cell = F.get(F.col("cells"), 0)
    metric_cell = F.get(F.col("cells"), 1)
    kept = rows.filter(
        cell_present(group_cell) & cell_present(metric_cell) & ~group_cell.getField("text").contains(marker)
    )
    return kept.withColumns(
        {
            "group_name": strip_unicode(group_cell.getField("text")),
            "metric_name": strip_unicode(metric_cell.getField("text")),
        }
    )


def has_long_name() -> Column:
    """Whether a row's cleaned group or metric name is longer than the mart allows; false when it has none."""
    limits = (LENGTH_LIMITS["dim_group"]["group_name"], LENGTH_LIMITS["dim_metric"]["metric_name"])
    texts = [F.get(F.col("cells"), k).getField("text") for k in (0, 1)]
    # Cleaning only shortens a name, so the few that are long before it are cleaned.
    long = [(F.char_length(t) > n) & (F.char_length(strip_unicode(t)) > n) for t, n in zip(texts, limits)]
    return F.coalesce(long[0], F.lit(False)) | F.coalesce(long[1], F.lit(False))


def service_months(files_with_months: DataFrame) -> DataFrame:
    """Per service code: the sorted distinct months of all its files' headers."""
    months = files_with_months.select(
        "service_code", F.explode(F.filter(F.col("months"), lambda m: m.isNotNull())).alias("year_month")
    )
    return months.groupBy("service_code").agg(F.array_sort(F.collect_set("year_month")).alias("service_months"))


def value_rows(rows: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Kept data rows with `vals`, the number of each cell below a month column, in place of their cells and months."""
    below = F.transform("months", lambda m, i: F.when(m.isNotNull(), F.get(F.col("cells"), i)))
    return keep_data_rows(rows, marker).withColumn("vals", cell_values(below)).drop("cells", "months")


def calendars(layouts: DataFrame, pad_months: bool = True) -> DataFrame:
    """The months that rows of each header layout get: layout_id and `calendar`, an array of year, month, year_month and place.

    `layouts` hold layout_id, service_code and months. Where they are marked as `loaded`,
    rows already have facts for the layout's months and get only the others. With padding, a row gets all
    months of its service; `place` is where a month lies in the row's own `vals`,
    and outside them when its header lacks the month. So months are parsed and
    looked up once per layout, not per observation.
    """
    entry = lambda m, place: F.struct(month_year(m).alias("year"), month_number(m).alias("month"), m.alias("year_month"), place.cast("int").alias("place"))
    if pad_months:
        layouts = layouts.join(F.broadcast(service_months(layouts)), "service_code")
        missing = F.array_except("service_months", F.when(F.col("loaded"), F.col("months")).otherwise(F.array().cast("array<string>")))
        calendar = F.transform(missing if "loaded" in layouts.columns else "service_months", lambda m: entry(m, F.array_position(F.col("months"), m) - 1))
    else:
        calendar = F.filter(F.transform("months", entry), lambda e: e["year_month"].isNotNull())
    return layouts.select("layout_id", calendar.alias("calendar"))


def unpivot(values: DataFrame, calendars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per row of `values` and entry of its layout's calendar: the columns, the entry's fields, `pos` and `value`.

    The explode is a plain array explode, which stays inside generated code.
    """
    rows = lookup_join(values, calendars, "layout_id", "inner", max_rows=HEADER_BROADCAST_ROWS)
    long = rows.select(*columns, "vals", F.posexplode_outer("calendar").alias("pos", "m")).filter(F.col("m").isNotNull())
    return long.select(*columns, "pos", "m.*", F.get(F.col("vals"), F.col("m.place")).alias("value"))


def observations(values: DataFrame, calendars: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Long observations of `value_rows`, which have a layout_id; `extra` names row columns to carry along, such as file_id."""
    long = unpivot(values, calendars, ["group_name", "service_code", "metric_name", *extra])
    return long.select("year", "month", "year_month", "group_name", "service_code", "metric_name", "value", *extra)


class WideFacts(ResolvedFacts):
    """Facts whose ids are known while their months are still side by side in one row.

    `rows` hold layout_id, vals, the names and the ids of group, service and metric;
    `combinations` tell how many rows, `n`, have each combination of those but vals;
    `calendars` hold the month ids. The facts are counted and numbered before they
    are unpivoted, so the many long rows are made and written only once.
    """

    def __init__(self, rows: DataFrame, combinations: DataFrame, calendars: DataFrame, months: DataFrame):
        self.rows, self.combinations = rows, combinations
        entries = calendars.select("layout_id", F.posexplode("calendar").alias("pos", "m")).select("layout_id", "pos", "m.*")
        found = lookup_join(entries, months, "year_month", "left")
        entry = F.struct("pos", "year_month", "place", "month_id")
        whole = found.groupBy("layout_id").agg(F.array_sort(F.collect_list(entry)).alias("calendar"))
        self.calendars = materialize(whole.withColumn("calendar", F.transform("calendar", lambda m: m.dropFields("pos"))), "calendars")

    def with_ids(self) -> DataFrame:
        names, ids = ["group_name", "service_code", "metric_name"], ["group_id", "service_id", "metric_id"]
        return unpivot(self.rows, self.calendars, names + ids).select(*FACT_KEY_COLUMNS, "value", "month_id", *ids)

    def unresolved(self) -> DataFrame:
        lost = F.size(F.filter("calendar", lambda m: m["month_id"].isNull()))
        sizes = self.calendars.select("layout_id", F.size("calendar").alias("n_months"), lost.alias("month"))
        rows = self.combinations.join(sizes, "layout_id")
        missing = {name: F.when(F.col(f"{name}_id").isNull(), F.col("n_months")).otherwise(0) for name in ("group", "service", "metric")}
        return stack_missing(rows.agg(*[F.coalesce(F.sum(F.col("n") * missing.get(name, F.col(name))), F.lit(0)).alias(name) for name in DIMENSIONS]))

    def id_uses(self) -> DataFrame:
        """A layout's calendar tells how many facts each of its rows gives: neither facts nor rows are read for it."""
        ids = ["group_id", "service_id", "metric_id"]
        months = self.calendars.select("layout_id", F.explode("calendar.month_id").alias("month_id")).dropna()
        sizes = months.groupBy("layout_id").agg(F.count(F.lit(1)).alias("n_months"))
        rows = self.combinations.dropna(subset=ids).join(sizes, "layout_id")
        by_month = rows.groupBy("layout_id").agg(F.sum("n").alias("n")).join(months, "layout_id")
        return stack_uses(by_month, ["month_id"]).unionByName(stack_uses(rows.withColumn("n", F.col("n") * F.col("n_months")), ids))

    def numbered(self, start: int = 1) -> DataFrame:
        """Rows with equally many months are stored in files of their own: a row's place in its file then gives its ids."""
        known = self.calendars.select("layout_id", F.filter("calendar", lambda m: m["month_id"].isNotNull()).alias("calendar"))
        sizes = known.select("layout_id", F.size("calendar").alias("n_months")).where("n_months > 0")
        ids = ["group_id", "service_id", "metric_id"]
        rows = self.rows.dropna(subset=ids).select("layout_id", *ids, "vals")
        rows = lookup_join(rows, sizes, "layout_id", "inner", max_rows=HEADER_BROADCAST_ROWS)
        stored = materialize(rows, "wide-facts", WIDE_FILE_ROWS, partition_by="n_months")
        files = stored.groupBy("n_months", F.col("_metadata.file_path").alias("path")).count().collect()
        after = accumulate((f["n_months"] * f["count"] for f in files), initial=start)
        firsts = stored.sparkSession.createDataFrame([(f["path"], n) for f, n in zip(files, after)], "path string, first_id long")
        placed = stored.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
        placed = placed.join(F.broadcast(firsts), "path").withColumn("first_id", F.col("first_id") + F.col("row") * F.col("n_months"))
        return unpivot(placed, known, ["first_id", *ids]).select((F.col("first_id") + F.col("pos")).alias("fact_id"), "month_id", *ids, "value")


def month_cells(rows: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Month cells of kept rows (own header months) with their kind, and whether their row has a percentage cell."""
    kept = keep_data_rows(rows, marker)
    percentage = F.transform("months", lambda m, i: m.isNotNull() & (F.get(F.col("cells"), i).getField("kind") == "percentage"))
    kept = kept.withColumn("in_percent", F.exists(percentage, lambda p: F.coalesce(p, F.lit(False))))
    long = kept.select("*", F.posexplode("months").alias("pos", "year_month")).where(F.col("year_month").isNotNull())
    cell = F.get(F.col("cells"), F.col("pos"))
    return long.select(
        "file_id", "row_idx", "year_month", "group_name", "service_code", "metric_name",
        cell.getField("kind").alias("kind"), cell_value(cell).alias("value"), "in_percent",
    )


def bad_cells(rows: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Month cells of kept rows (own header months) that hold text but no usable number."""
    kept = keep_data_rows(rows, marker)
    long = kept.select("*", F.posexplode("months").alias("pos", "year_month")).filter(
        F.col("year_month").isNotNull()
    )
    cell: Column = F.get(F.col("cells"), F.col("pos"))
    flagged = long.filter(cell_present(cell) & cell_value(cell).isNull())
    return flagged.select(
        "file_id",
        "row_idx",
        F.col("pos").cast("int").alias("pos"),
        "year_month",
        "group_name",
        "metric_name",
        cell.getField("kind").alias("kind"),
        cell.getField("text").alias("text"),
    )
