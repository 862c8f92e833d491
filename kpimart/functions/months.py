"""Month keys: header labels to 'YYYY-MM', and arithmetic on month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_TEXT = r"^[0-9]{4}[-/](0[1-9]|1[0-2])\z"
_DATE_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}\z"


def header_month(cell: Column) -> Column:
    """'YYYY-MM' held by a header cell, or null.

    A date cell gives its month; a string cell counts only when it is exactly
    'YYYY-MM' or 'YYYY/MM' with a month of 01 to 12. Labels such as '2019-13',
    'mar/19', '2019-3' or '2019-04-15' written as text are not months.
    """
    kind = cell.getField("kind")
    text = cell.getField("text")
    return (
        F.when((kind == "date") & text.rlike(_DATE_TEXT), F.substring(text, 1, 7))
        .when((kind == "string") & text.rlike(_MONTH_TEXT), F.translate(text, "/", "-"))
    )


def month_year(year_month: Column) -> Column:
    """Year of a 'YYYY-MM' key as an int."""
    return F.substring(year_month, 1, 4).cast("int")


def month_number(year_month: Column) -> Column:
    """Month (1-12) of a 'YYYY-MM' key as an int."""
    return F.substring(year_month, 6, 2).cast("int")


def month_index(year_month: Column) -> Column:
    """Months since year 0 of a 'YYYY-MM' key: consecutive months differ by one."""
    return month_year(year_month) * 12 + month_number(year_month) - 1


def month_key(index: Column) -> Column:
    """Inverse of month_index: 'YYYY-MM' of a month count."""
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def month_start(year_month: Column) -> Column:
    """First day of a 'YYYY-MM' month as a date."""
    return F.to_date(F.concat(year_month, F.lit("-01")), "yyyy-MM-dd")
