"""One trusted figure per grain: one unit, one spelling of each name, the newest workbook first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import canonical_name
from ..session import materialize
from .analytics import GRAIN
from .grains import newest, number_files, row_age
from .joins import lookup_join
from .keys import assign_ids


def mixed_units(cells: DataFrame) -> DataFrame:
    """Workbooks that give a metric as fractions while some workbook gives plain numbers for it.

    `cells` are month cells with their kind: a `percentage` cell holds a fraction, a
    `float` cell a plain number. Metric names compare exactly.
    """
    known = cells.where(F.col("value").isNotNull())
    fractions = known.where("kind = 'percentage'").groupBy("file_id", "metric_name").agg(
        F.count(F.lit(1)).alias("n_fractions"), F.avg("value").alias("mean_fraction")
    )
    plain = known.where("kind = 'float'").groupBy("metric_name").agg(F.avg("value").alias("mean_plain"))
    return fractions.join(plain, "metric_name").select("file_id", "metric_name", "n_fractions", "mean_fraction", "mean_plain")


def in_one_unit(cells: DataFrame) -> DataFrame:
    """Cells with fractions as plain percentages, also those written as text in a row of percentages."""
    written = (F.col("kind") == "string") & F.col("value").between(-1, 1) & F.col("in_percent")
    fraction = (F.col("kind") == "percentage") | written
    return cells.withColumn("value", F.when(fraction, F.col("value") * 100).otherwise(F.col("value")))


def kept_spellings(cells: DataFrame, column: str) -> DataFrame:
    """For every name in the column, the most frequent one that differs from it only in case, accent form or spacing.

    Ties go to the first in binary order. One row per distinct name: `column` and `kept`.
    """
    names = cells.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("form", canonical_name(F.col(column)))
    order = Window.partitionBy("form").orderBy(F.desc("n"), column).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return names.select(column, F.first(column).over(order).alias("kept"))


def curate(cells: DataFrame, listing: DataFrame, spellings: dict[str, DataFrame]) -> DataFrame:
    """The figures of all month cells: the newest file's value per grain, in one unit and under the kept names."""
    numbers = {}
    for column, names in spellings.items():
        kept = materialize(assign_ids(names.select("kept").distinct(), f"{column}_id", order_by=["kept"]), "kept-names")
        numbers[column] = kept.withColumnRenamed("kept", column)
        cells = lookup_join(cells, names.join(kept, "kept").drop("kept"), column, "inner").drop(column)
    grain = [f"{c}_id" if c in numbers else c for c in GRAIN]
    dated = lookup_join(in_one_unit(cells), number_files(listing), "file_id", "inner").withColumn("row_age", row_age())
    best = dated.groupBy(*grain).agg(newest("value", ["row_age"]), newest("file_id", ["row_age"]))
    for column, names in numbers.items():
        best = lookup_join(best, names, f"{column}_id", "inner")
    return best.select(*GRAIN, "value", "file_id")
