"""Search and preset jobs over a stored store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import search as ops
from rollbook.store import load_store


def person_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.person_activity(load_store(spark, root))


def search_text(spark: SparkSession, root: str, q: str = "Ou") -> DataFrame:
    return ops.search_people(load_store(spark, root), q=q)


def search_course(spark: SparkSession, root: str, course: int = 1) -> DataFrame:
    return ops.search_people(load_store(spark, root), course=course)


def search_waiver(spark: SparkSession, root: str, waiver: str = "scholarship") -> DataFrame:
    return ops.search_people(load_store(spark, root), waiver=waiver)


def search_no_waiver(spark: SparkSession, root: str) -> DataFrame:
    return ops.search_people(load_store(spark, root), waiver="none")


def search_has_cert(spark: SparkSession, root: str) -> DataFrame:
    return ops.search_people(load_store(spark, root), has_cert="yes")


def search_missing_cert(spark: SparkSession, root: str) -> DataFrame:
    return ops.search_people(load_store(spark, root), has_cert="no")


def search_batch_type(spark: SparkSession, root: str, batch_type: str = "Online") -> DataFrame:
    return ops.search_people(load_store(spark, root), batch_type=batch_type)


def search_country(spark: SparkSession, root: str, country: str = "niger") -> DataFrame:
    return ops.search_people(load_store(spark, root), country=country)


def search_start_range(
    spark: SparkSession, root: str, start_from: str = "2024-01-01", start_to: str = "2024-06-30"
) -> DataFrame:
    return ops.search_people(load_store(spark, root), start_from=start_from, start_to=start_to)


def search_people(
    spark: SparkSession,
    root: str,
    q: str = "a",
    waiver: str = "discount",
    batch_type: str = "public",
    start_from: str = "2022-01-01",
) -> DataFrame:
    return ops.search_people(
        load_store(spark, root), q=q, waiver=waiver, batch_type=batch_type, start_from=start_from
    )


def preset_scholarship_cert(spark: SparkSession, root: str) -> DataFrame:
    return ops.preset(load_store(spark, root), "scholarship_cert")


def preset_discount(spark: SparkSession, root: str) -> DataFrame:
    return ops.preset(load_store(spark, root), "discount")


def preset_no_cert(spark: SparkSession, root: str) -> DataFrame:
    return ops.preset(load_store(spark, root), "no_cert")


def preset_multi_course(spark: SparkSession, root: str) -> DataFrame:
    return ops.preset(load_store(spark, root), "multi_course")


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """People named by merge requests, each once."""
    store = load_store(spark, root)
    pairs = spark.read.parquet(f"{root}/merge_pairs.parquet")
    keys = pairs.select(F.col("keep_id").alias("id")).unionByName(pairs.select(F.col("drop_id").alias("id")))
    return ops.lookup(store.near("people", keys), keys)
