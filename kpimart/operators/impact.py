"""What a load would change: stored figures against incoming ones, grain by grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .star import FACT_KEY_COLUMNS


def load_impact(stored: DataFrame, incoming: DataFrame, grain: Sequence[str] = FACT_KEY_COLUMNS) -> DataFrame:
    """Grains that replacing `stored` by `incoming` adds, changes, removes or leaves, per service and month.

    Both have the four natural keys and a value. Rows with a missing key or value
    don't count. A grain is unchanged when both sides hold the same values equally
    often. Values are counted where they lie before they travel, and no grain's values
    are ever gathered, so a grain repeated many times does no harm. `grain` may name
    a number that stands for the names (see `grains`), beside the service and month.
    """
    sides = [
        frame.dropna(subset=[*grain, "value"]).select(*grain, "value", F.lit(old).alias("old"), F.lit(1 - old).alias("new"))
        for frame, old in ((stored, 1), (incoming, 0))
    ]
    values = sides[0].unionByName(sides[1]).groupBy(*grain, "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    grains = values.groupBy(*grain).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.bool_and(F.col("old") == F.col("new")).alias("same")
    )
    return grains.groupBy("service_code", "year_month").agg(
        F.count_if(F.expr("old = 0")).alias("n_added"),
        F.count_if(F.expr("old > 0 and new > 0 and not same")).alias("n_changed"),
        F.count_if(F.expr("new = 0")).alias("n_removed"),
        F.count_if(F.expr("same")).alias("n_unchanged"),
    )
