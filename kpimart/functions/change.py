"""Report arithmetic: percentage change, gaps and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100, and 0 when prev is null or 0 or cur is null."""
    return F.coalesce(F.try_divide(cur - prev, prev) * F.lit(100.0), F.lit(0.0))


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round to `places` decimals, halves away from zero, as a double.

    The double goes through a decimal first so that float noise such as
    14.284999999 for 14.285 still rounds the way the decimal figure does.
    Values too large for the decimal fall back to rounding the double.
    """
    as_decimal = F.round(x.try_cast("decimal(38,8)"), places).cast("double")
    return F.when(x.isNotNull(), F.coalesce(as_decimal, F.round(x, places)))
