"""Jobs on how people move between courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import learners as ops
from rollbook.store import load_store


def course_combinations(spark: SparkSession, root: str) -> DataFrame:
    return ops.course_combinations(load_store(spark, root))


def returning_learners(spark: SparkSession, root: str) -> DataFrame:
    return ops.returning_learners(load_store(spark, root))
