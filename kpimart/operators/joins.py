"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task. Dimension key
# maps (months, groups, services, metrics) are far below it; past it the join
# falls back to a shuffle join, where adaptive execution splits skewed keys.
BROADCAST_ROWS = 2_000_000


def shipped(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The lookup, marked to be broadcast when it has at most `max_rows` rows."""
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def lookup_join(
    big: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left", max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Join `big` to `lookup`, broadcasting the lookup only when its row count is within `max_rows`.

    Counting the lookup is one small job; a broadcast avoids shuffling every
    row of `big` (and so any hot key of it) for each lookup.
    """
    return big.join(shipped(lookup, max_rows), on if isinstance(on, str) else list(on), how)
