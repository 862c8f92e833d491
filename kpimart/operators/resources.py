"""Matching download targets to catalog resources.

A target (service, year) matches a resource whose title *contains*
'<prefix> - <service> - <year>'. The containment test is made an equi-join:
every occurrence of '<prefix> - ' in a title is followed by some text, and
the title contains a target's needle exactly when one of those texts starts
with '<service> - <year>'. Cutting each text at the few distinct suffix
lengths of the targets gives join keys, so no title is ever compared with
every target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RESOURCE_TITLE_PREFIX


def _literal(text: str) -> str:
    """A Java regular expression matching `text` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def distinct_targets(targets: DataFrame) -> DataFrame:
    """Distinct (service_code, year) pairs, compared exactly."""
    return targets.select("service_code", "year").distinct()


def title_matches(resources: DataFrame, targets: DataFrame, prefix: str = RESOURCE_TITLE_PREFIX) -> DataFrame:
    """Every (target, resource) pair whose title contains the target's needle."""
    lead = prefix + " - "
    tg = distinct_targets(targets).withColumn("suffix", F.concat_ws(" - ", "service_code", "year"))
    lengths = sorted(r[0] for r in tg.select(F.length("suffix")).distinct().collect() if r[0] is not None)
    if not lengths:
        return resources.filter(F.lit(False)).select(
            F.lit(None).cast("string").alias("service_code"), F.lit(None).cast("string").alias("year"), "*"
        )
    pieces = F.filter(F.split(F.col("title"), _literal(lead), -1), lambda _, i: i > 0)
    tails = resources.select("*", F.explode(pieces).alias("tail"))
    keys = tails.select(
        "*", F.explode(F.array(*[F.substring("tail", 1, n) for n in lengths])).alias("suffix")
    ).drop("tail")
    return keys.join(tg, "suffix").drop("suffix")


def match_resources(resources: DataFrame, targets: DataFrame, prefix: str = RESOURCE_TITLE_PREFIX) -> DataFrame:
    """For each distinct target, the first matching resource in (page_id, pos) order; nulls when none."""
    hits = title_matches(resources, targets, prefix)
    first = hits.groupBy("service_code", "year").agg(
        F.min_by(F.struct("page_id", "href"), F.struct("page_id", "pos")).alias("m")
    )
    out = distinct_targets(targets).join(first, ["service_code", "year"], "left")
    return out.select("service_code", "year", F.col("m.page_id").alias("page_id"), F.col("m.href").alias("href"))


def unmatched_targets(matches: DataFrame) -> DataFrame:
    """Targets whose match has no link."""
    return matches.filter(F.col("href").isNull()).select("service_code", "year")


def latest_resource(
    resources: DataFrame, pages: DataFrame, targets: DataFrame, prefix: str = RESOURCE_TITLE_PREFIX
) -> DataFrame:
    """For each target, the matching resource of the most recently saved page (then page_id, pos)."""
    dated = resources.join(pages.select("page_id", "fetched_at"), "page_id")
    hits = title_matches(dated, targets, prefix)
    order = F.struct(F.col("fetched_at"), (-F.col("page_id")).alias("p"), (-F.col("pos")).alias("q"))
    best = hits.groupBy("service_code", "year").agg(
        F.max_by(F.struct("page_id", "fetched_at", "href"), order).alias("m")
    )
    out = distinct_targets(targets).join(best, ["service_code", "year"], "left")
    return out.select(
        "service_code", "year", F.col("m.page_id").alias("page_id"), F.col("m.fetched_at").alias("fetched_at"),
        F.col("m.href").alias("href"),
    )


def resource_inventory(resources: DataFrame, prefix: str = RESOURCE_TITLE_PREFIX) -> DataFrame:
    """Per (service, year) parsed from indicator titles: distinct pages and distinct links offering it."""
    pattern = "^" + _literal(prefix + " - ") + r"(\p{L}+) - ([0-9]{4})"
    parsed = resources.filter(F.col("title").rlike(pattern)).select(
        F.regexp_extract("title", pattern, 1).alias("service_code"),
        F.regexp_extract("title", pattern, 2).alias("year"),
        "page_id",
        "href",
    )
    return parsed.groupBy("service_code", "year").agg(
        F.count_distinct("page_id").alias("n_pages"), F.count_distinct("href").alias("n_links")
    )


def download_plan(targets: DataFrame, present: DataFrame, offered: DataFrame) -> DataFrame:
    """For each target: its workbook is present, has to be fetched from a link, or isn't offered.

    `present` has the (service_code, year) that loaded workbooks cover, `offered` a
    link for each target that has one. Codes and years compare exactly.
    """
    here = present.select("service_code", "year").distinct().withColumn("here", F.lit(True))
    known = distinct_targets(targets).join(here, ["service_code", "year"], "left")
    known = known.join(offered.select("service_code", "year", "href"), ["service_code", "year"], "left")
    status = F.when(F.col("here"), "present").when(F.col("href").isNotNull(), "to_fetch").otherwise("not_offered")
    return known.select("service_code", "year", status.alias("status"), F.when(status == "to_fetch", F.col("href")).alias("href"))
