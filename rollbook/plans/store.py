"""Store-level jobs: snapshot round trip, constraint audit and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import reports
from rollbook.operators.constraints import check_constraints as audit
from rollbook.schema import STORE_TABLES
from rollbook.session import materialize, work_path
from rollbook.store import load_snapshot, load_store, save_store


def store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the store as a new snapshot, read it back with fixed schemas, check counts."""
    store = load_store(spark, root)
    path = save_store(store, work_path(spark, "snapshot"), copy=True)
    saved = load_snapshot(spark, path)
    counts = None
    for name in STORE_TABLES:
        pair = store.table(name).agg(F.count("*").alias("before")).select(
            F.lit(name).alias("t"), "before"
        ).join(saved.table(name).agg(F.count("*").alias("after")).select(F.lit(name).alias("t"), "after"), "t")
        counts = pair if counts is None else counts.unionByName(pair)
    bad = [r["t"] for r in counts.collect() if r["before"] != r["after"]]
    if bad:
        raise RuntimeError(f"snapshot {path} lost rows in {bad}")
    return saved.people


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return audit(load_store(spark, root))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts, country totals and map coverage; writes the map's JSON and bands."""
    store = load_store(spark, root)
    totals = materialize(reports.enrollments_by_country(store), "country-totals")
    out = work_path(spark, "dashboard")
    reports.country_json(totals).write.parquet(f"{out}/country_json.parquet")
    countries = spark.read.parquet(f"{root}/map_countries.parquet")
    reports.country_bands(totals, countries).write.parquet(f"{out}/country_bands.parquet")
    stats = reports.dashboard_stats(store)
    coverage = reports.country_coverage(totals).select(
        F.col("countries"), F.col("enrollments").alias("country_enrollments")
    )
    mapped = totals.join(countries.select(F.col("country_name").alias("country")), "country", "left_semi").agg(
        F.count("*").cast("bigint").alias("mapped_countries")
    )
    return reports.side_by_side([stats, coverage, mapped])
