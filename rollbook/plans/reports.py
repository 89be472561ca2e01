"""Report jobs over a stored store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import reports as ops
from rollbook.store import load_store


def enrollment_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrollment_history(load_store(spark, root))


def batch_details(spark: SparkSession, root: str) -> DataFrame:
    return ops.batch_details(load_store(spark, root))


def batch_roster(spark: SparkSession, root: str) -> DataFrame:
    return ops.batch_roster(load_store(spark, root))


def enrollment_details(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrollment_details(load_store(spark, root))


def report_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.report_labels(load_store(spark, root))


def course_list(spark: SparkSession, root: str) -> DataFrame:
    return ops.course_list(load_store(spark, root))


def person_emails(spark: SparkSession, root: str) -> DataFrame:
    return ops.person_emails(load_store(spark, root))


def result_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrollment_counts(load_store(spark, root))


def dashboard_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.dashboard_stats(load_store(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.table_counts(load_store(spark, root))


def enrollments_by_country(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrollments_by_country(load_store(spark, root))


def country_bands(spark: SparkSession, root: str) -> DataFrame:
    counts = ops.enrollments_by_country(load_store(spark, root))
    return ops.country_bands(counts, spark.read.parquet(f"{root}/map_countries.parquet"))


def country_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ops.country_coverage(ops.enrollments_by_country(load_store(spark, root)))


def export_country_json(spark: SparkSession, root: str) -> DataFrame:
    return ops.country_json(ops.enrollments_by_country(load_store(spark, root)))


def course_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.course_summary(load_store(spark, root))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.batch_summary(load_store(spark, root))


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every person with their enrollment history and addresses as sorted arrays."""
    return ops.person_profiles(load_store(spark, root))


def export_people_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the scholarship-with-certificate cohort as CSV and read the files back."""
    from rollbook.operators.search import preset
    from rollbook.session import work_path
    from rollbook.sources.export import export_people

    path = work_path(spark, "export")
    export_people(preset(load_store(spark, root), "scholarship_cert"), path)
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').schema(
        "`ID` string, `First Name` string, `Last Name` string, `Email` string, `City` string, `Country` string"
    ).csv(path)
