"""Column functions of the indicator mart: labels, numbers, months and report arithmetic."""

from .change import pct_change, round_half_away
from .labels import canonical_name, collapse_spaces, column_label, nfc, strip_unicode
from .months import header_month, month_index, month_key, month_number, month_start, month_year
from .numbers import PLAIN_NUMBER, cell_present, cell_value, cell_values, finite_or_null

__all__ = [
    "PLAIN_NUMBER",
    "canonical_name",
    "cell_present",
    "cell_value",
    "cell_values",
    "collapse_spaces",
    "column_label",
    "finite_or_null",
    "header_month",
    "month_index",
    "month_key",
    "month_number",
    "month_start",
    "month_year",
    "nfc",
    "pct_change",
    "round_half_away",
    "strip_unicode",
]
