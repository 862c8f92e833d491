"""Cell values: turning typed spreadsheet cells into finite doubles or nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .labels import strip_unicode

# A plain decimal: optional sign, digits with an optional point, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

NUMERIC_KINDS = ("float", "percentage")


def finite_or_null(x: Column) -> Column:
    """Null for NaN and for plus or minus infinity."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def _parsed(cell: Column) -> Column:
    """Number that a cell's text gives, which may be infinite or NaN, or null."""
    kind = cell.getField("kind")
    text = cell.getField("text")
    stripped = strip_unicode(text)
    return (
        F.when(kind.isin(*NUMERIC_KINDS), text.try_cast("double"))
        .when((kind == "string") & stripped.rlike(PLAIN_NUMBER), stripped.try_cast("double"))
    )


def cell_value(cell: Column) -> Column:
    """Number of a cell struct<kind, text>, or null.

    Float and percentage cells give the number of their text (a percentage
    holds the fraction). A string cell gives a number only when its stripped
    text is a plain decimal; '-', 'ND', '1,5', '12%', 'inf', 'NaN' and '1d'
    give null, and so does anything that overflows to infinity.
    """
    return finite_or_null(_parsed(cell))


def cell_values(cells: Column) -> Column:
    """The `cell_value` of each cell of an array.

    Cells are parsed in a step of their own: within one step, each mention of a number would parse its text again.
    """
    return F.transform(F.transform(cells, _parsed), finite_or_null)


def cell_present(cell: Column) -> Column:
    """True when a cell exists, is not of kind 'empty' and has text."""
    return (
        cell.isNotNull()
        & (F.coalesce(cell.getField("kind"), F.lit("empty")) != "empty")
        & cell.getField("text").isNotNull()
    )
