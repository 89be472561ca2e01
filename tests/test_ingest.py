"""Ingest operators against the row-at-a-time model, on whole test tables."""

import datetime
import os

import pytest

from rollbook.operators.ingest import ingest
from rollbook.plans.ingest import applied_uploads
from rollbook.operators.cleaning import BULK, UPLOAD
from rollbook.schema import STORE_SCHEMAS, STORE_TABLES
from rollbook.store import empty_store, load_store
from tests import sequential
from tests.conftest import data_dir


def as_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def model_rows(rows, cols):
    return sorted((tuple(r.get(c) for c in cols) for r in rows), key=repr)


def records(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


@pytest.mark.parametrize("mode", [UPLOAD, BULK])
def test_ingest_matches_sequential_model(spark, scale, mode):
    root = data_dir(scale)
    store = load_store(spark, root) if mode == UPLOAD else empty_store(spark)
    feed = spark.read.parquet(f"{root}/feed_rows.parquet")
    run = ingest(store, feed, mode)
    want = sequential.ingest({t: records(store.table(t)) for t in STORE_TABLES}, records(feed), mode)
    for table in STORE_TABLES:
        cols = STORE_SCHEMAS[table].fieldNames()
        got = as_rows(run.store.table(table), cols)
        exp = model_rows(want[table], cols)
        assert len(got) == len(exp), table
        assert got == exp, table
    if mode == UPLOAD:
        cols = ["upload_id", "new_people", "existing_people", "new_enrollments", "skipped"]
        assert as_rows(run.upload_report, cols) == model_rows(want["upload_report"], cols)


def test_normalize_dates_matches_model(spark):
    from rollbook.plans.cleaning import normalize_dates

    root = data_dir("odd")
    got = normalize_dates(spark, root).collect()
    feed = {(r["upload_id"], r["line_no"]): r for r in spark.read.parquet(f"{root}/feed_rows.parquet").collect()}
    for r in got:
        raw = feed[(r["upload_id"], r["line_no"])]
        for c in ("start_date", "end_date", "issue_date"):
            assert r[c] == sequential.norm_date(raw[c]), (raw[c], r[c])


def test_normalize_dates_examples(spark):
    from pyspark.sql import functions as F

    from rollbook.functions.dates import normalize_date

    cases = {
        "03/04/2024": "2024-03-04",
        "13/04/2024": "2024-04-13",
        "Mar  5, 2024": "2024-03-05",
        "March 5,2024": "2024-03-05",
        "02/30/2024": "02/30/2024",
        " TBD ": "TBD",
        "  ": None,
        "2024-03-05T09:00:00": "2024-03-05",
        "20240305": "2024-03-05",
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    out = {r["d"]: r["n"] for r in df.select("d", normalize_date("d").alias("n")).collect()}
    assert out == cases
    again = df.select(normalize_date(normalize_date(F.col("d"))).alias("n")).collect()
    assert sorted(map(repr, (r["n"] for r in again))) == sorted(map(repr, cases.values()))


def test_ingest_stages_match_sql(spark):
    from rollbook.plans import ingest as jobs
    from rollbook.plans import ingest_sql
    from tests.oracle import assert_same

    root = data_dir("odd")
    assert_same(jobs.assign_ids(spark, root), root, ingest_sql.NEW_COURSE_IDS_SQL)
    assert_same(jobs.upsert_courses(spark, root), root, ingest_sql.COURSES_AFTER_UPSERT_SQL)
    assert_same(jobs.upsert_people(spark, root), root, ingest_sql.PEOPLE_AFTER_UPSERT_SQL)


def test_rerun_applies_no_upload_twice(spark, scratch):
    from pyspark.sql import functions as F

    from rollbook.plans.ingest import apply_uploads

    root = data_dir("sf0.001")
    feed = spark.read.parquet(f"{root}/feed_rows.parquet")
    # Files apply in order of receipt, so the first run takes the earliest half.
    arrivals = feed.groupBy("upload_id").agg(F.min("received_at").alias("at")).collect()
    uploads = [r["upload_id"] for r in sorted(arrivals, key=lambda r: (r["at"], r["upload_id"]))]
    early = feed.filter(F.col("upload_id").isin(uploads[: len(uploads) // 2]))
    once = apply_uploads(spark, root, feed, f"{scratch}/once")
    again = apply_uploads(spark, once, feed, f"{scratch}/again")
    half = apply_uploads(spark, root, early, f"{scratch}/half")
    rest = apply_uploads(spark, half, feed, f"{scratch}/rest")
    for table in STORE_TABLES:
        cols = STORE_SCHEMAS[table].fieldNames()
        first = as_rows(load_store(spark, once).table(table), cols)
        assert as_rows(load_store(spark, again).table(table), cols) == first, table
        assert as_rows(load_store(spark, rest).table(table), cols) == first, table


def test_snapshot_without_its_ledger_is_not_complete(spark, scratch, sf0001):
    from rollbook.store import is_complete, save_store

    class Unwritable:
        """Stands for a ledger whose write fails."""

        @property
        def write(self):
            raise OSError("stopped")

    with pytest.raises(OSError):
        save_store(load_store(spark, sf0001), scratch, copy=True, notes={"applied_uploads": Unwritable()})
    (folder,) = os.listdir(scratch)
    assert not is_complete(spark, os.path.join(scratch, folder))


def test_a_store_without_a_ledger_leaves_the_feed_in_place(spark):
    feed = spark.range(9).withColumnRenamed("id", "upload_id")
    pending = feed.join(applied_uploads(spark, empty_store(spark)), "upload_id", "left_anti")
    assert "Exchange hashpartitioning" not in pending._jdf.queryExecution().executedPlan().toString()
    assert pending.count() == 9


def test_only_numbers_travel_until_ids_are_known(spark, sf0001):
    """Long notes must not pass through the shuffles that find each person's and batch's first row."""
    run = ingest(load_store(spark, sf0001), spark.read.parquet(f"{sf0001}/feed_rows.parquet"))
    assert {kind for _, kind in run._pairs.dtypes} == {"bigint"}


def test_rows_of_one_place_stay_apart(spark):
    """A row delivered twice gives one enrollment, and rows without a line number come first."""
    # Made-up uploads of one file: (line, person, notes).
    rows = [(1, "a@t", "kept"), (1, "a@t", "kept"), (2, "a@t", "later"), (2, "b@t", "later"), (None, "b@t", "first")]
    feed = spark.createDataFrame(
        [(datetime.datetime(2024, 1, 1), 7, n, e, "Maps", x) for n, e, x in rows],
        "received_at timestamp, upload_id long, line_no int, primary_email string, course string, notes string",
    )
    run = ingest(empty_store(spark), feed)
    assert sorted((r["id"], r["notes"]) for r in run.enrollments.collect()) == [(1, "first"), (2, "kept")]
