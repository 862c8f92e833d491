"""Catalog jobs: resources offered by the saved pages and the link chosen for each download target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import resources as M
from ..sources import catalog
from ..sources import workbooks as W
from ..sources.tables import TableSet
from .ingest import IncomingBatch


def extract_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Title and access link of every resource item of the saved pages."""
    return catalog.extract_resources(TableSet(spark, folder)("catalog_pages", "page_id", "html"))


def match_resources(spark: SparkSession, folder: str) -> DataFrame:
    """For each download target, the first resource whose title names its service and year."""
    t = TableSet(spark, folder)
    return M.match_resources(extract_resources(spark, folder), t("download_targets"))


def unmatched_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Download targets that no resource satisfies."""
    return M.unmatched_targets(match_resources(spark, folder))


def latest_resource_per_target(spark: SparkSession, folder: str) -> DataFrame:
    """For each download target, the resource of the most recently saved page listing it."""
    t = TableSet(spark, folder)
    return M.latest_resource(extract_resources(spark, folder), t("catalog_pages", "page_id", "fetched_at"), t("download_targets"))


def resource_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pages and links offering each indicator resource, by service and year."""
    return M.resource_inventory(extract_resources(spark, folder))


def pages_without_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Saved pages from which no downloadable resource can be extracted."""
    pages = TableSet(spark, folder)("catalog_pages", "page_id", "url", "html")
    return catalog.pages_without_resources(pages)


def download_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What to do for each download target; a workbook counts for the years of its month columns, not of its name."""
    batch = IncomingBatch.from_folder(spark, folder)
    months = W.month_columns(batch.file_headers()).join(batch.files(), "file_id")
    present = months.select("service_code", F.substring("year_month", 1, 4).alias("year"))
    return M.download_plan(TableSet(spark, folder)("download_targets"), present, latest_resource_per_target(spark, folder))
