"""Jobs that chain ingest, merge and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import approx
from rollbook.operators import ingest as ingest_ops
from rollbook.operators.search import preset
from rollbook.plans.ingest import apply_uploads, read_feed
from rollbook.plans.merge import merge_requests
from rollbook.session import work_path
from rollbook.store import load_snapshot, load_store


def cohort_after_upload(spark: SparkSession, root: str) -> DataFrame:
    """Scholarship holders with a certificate, searched in the store after ingest."""
    path = apply_uploads(spark, root, read_feed(spark, root), work_path(spark, "ingest"))
    return preset(load_snapshot(spark, path), "scholarship_cert")


def merge_then_reupload(spark: SparkSession, root: str) -> DataFrame:
    """Dropped people's primary addresses that the feed brings back as people."""
    store = load_store(spark, root)
    pairs = spark.read.parquet(f"{root}/merge_pairs.parquet")
    merged = merge_requests(spark, root, pairs, work_path(spark, "merge"))
    status = spark.read.parquet(merged.files["merge_status"])
    after = ingest_ops.ingest(merged, read_feed(spark, root)).people
    dropped = status.filter(F.col("status") == "ok").join(
        store.people.select(F.col("id").alias("drop_id"), F.col("primary_email").alias("email")), "drop_id"
    )
    return dropped.join(
        after.select(F.col("primary_email").alias("email"), F.col("id").alias("new_person_id")), "email"
    ).select("request_id", "email", "new_person_id")


def approx_distinct_participants(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_participants(read_feed(spark, root))


def approx_top_courses(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_courses(read_feed(spark, root))
