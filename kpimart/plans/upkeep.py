"""Keeping a stored mart in shape: merging new workbooks, repairing faults, and previewing a load.

The folder's own tables are only read; jobs that write do so in a new folder
under the shared checkpoint folder. The functions they call work on any mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import repair as R
from ..operators import star as S
from ..operators.grains import number_labels, with_numbers
from ..operators.impact import load_impact as impact
from ..operators.merging import merge_figures
from ..session import scratch_folder
from ..sources.mart import MART_TABLES
from ..sources.monthly import FACTS, MonthlyMart
from ..sources.tables import TableSet
from .analytics import latest_value_per_grain
from .ingest import IncomingBatch


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = TableSet(spark, folder)
    return {name: t(name) for name in MART_TABLES}


def merge_load(spark: SparkSession, folder: str) -> DataFrame:
    """The facts after merging the newest figures of all workbooks into the stored mart; all other facts stay."""
    mart = MonthlyMart(spark, scratch_folder(spark, "merged-mart")).create(_stored(spark, folder))
    merge_figures(mart, latest_value_per_grain(spark, folder), S.service_dimension(spark))
    return mart.read(FACTS).drop("fact_id")


def write_repair(repaired: R.Repair, mart: MonthlyMart) -> DataFrame:
    """Write the repaired tables as a new mart, and beside them the rows set aside; returns the facts."""
    mart.create(repaired.tables)
    for table, rows in repaired.set_aside.items():
        rows.write.parquet(mart.path(f"set_aside/{table}"))
    return mart.read(FACTS)


def repair_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of the stored mart after repair, repointed to the members that stayed."""
    return write_repair(R.repair(_stored(spark, folder)), MonthlyMart(spark, scratch_folder(spark, "repaired-mart")))


def load_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How many stored figures a full load would add, change, remove or leave, by service and month; writes nothing."""
    stored = _stored(spark, folder)
    facts = S.attach_names(stored[FACTS], {name: stored[table] for name, (table, _, _) in S.DIMENSIONS.items()})
    batch = IncomingBatch.from_folder(spark, folder)
    labels = number_labels(batch.label_triples(), facts)
    sides = [with_numbers(side, labels) for side in (facts, batch.observations(pad_months=False))]
    return impact(*sides, grain=("year_month", "service_code", "label_id"))
