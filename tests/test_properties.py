"""Properties: results do not depend on input order or partitioning, and unpivot sizes add up."""

from __future__ import annotations

from pyspark.sql import functions as F
from kpimart.operators import reshape
from kpimart.plans.ingest import IncomingBatch


def _tables(spark, folder):
    read = lambda n: spark.read.parquet(f"{folder}/{n}.parquet")
    return read("fact_observation"), read("dim_metric"), read("dim_month"), read("dim_group")


def test_unpivot_sizes(spark, sf001):
    b = IncomingBatch.from_folder(spark, sf001)
    kept = reshape.keep_data_rows(b.rows())
    own = kept.select(F.size(F.filter("months", lambda m: m.isNotNull())).alias("n")).agg(F.sum("n")).first()[0]
    assert b.observations(pad_months=False).count() == own
    per_service = reshape.service_months(b.file_headers())
    padded = (
        kept.join(per_service, "service_code").select(F.size("service_months").alias("n")).agg(F.sum("n")).first()[0]
    )
    assert b.observations().count() == padded


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def test_observations_ignore_partitioning(spark, sf001):
    b = IncomingBatch.from_folder(spark, sf001)
    base = sorted((tuple(r) for r in b.observations(pad_months=False).collect()), key=_key)
    spread = IncomingBatch(b.listing, b.sheet_rows.repartition(5).orderBy(F.rand(seed=3)))
    got = sorted((tuple(r) for r in spread.observations(pad_months=False).collect()), key=_key)
    assert got == base
