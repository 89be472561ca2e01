"""Feed cleaning jobs over the stored feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import cleaning as ops
from rollbook.session import work_path


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/feed_rows.parquet")


def clean_strings(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_strings(_feed(spark, root))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalize_dates(_feed(spark, root))


def parse_attended(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_attended(_feed(spark, root))


def default_batch_type(spark: SparkSession, root: str) -> DataFrame:
    return ops.default_batch_type(_feed(spark, root))


def clean_certificate_ids(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_certificate_ids(_feed(spark, root))


def split_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.split_valid_rows(_feed(spark, root))


def quarantine(feed: DataFrame, out_path: str) -> DataFrame:
    """Write rows upload rules reject, with the reason, and return them as written."""
    ops.reject_reasons(feed).write.parquet(out_path)
    return feed.sparkSession.read.parquet(out_path)


def feed_reject_report(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(_feed(spark, root), work_path(spark, "quarantine"))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    return ops.empty_columns(_feed(spark, root))
