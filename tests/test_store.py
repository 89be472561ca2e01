"""What a commit writes: touched buckets only, required columns, and nothing at all if a rule is broken."""

import os

import pyarrow.parquet as pq
import pytest

from rollbook.operators import edits
from rollbook.plans.ingest import apply_latest_upload, apply_uploads, latest_upload
from rollbook.schema import STORE_SCHEMAS, STORE_TABLES
from rollbook.store import Change, Store, load_store, save_store
from tests.test_ingest import as_rows, records


def parquet_files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def rows_of(spark, root, table):
    return as_rows(load_store(spark, root).table(table), STORE_SCHEMAS[table].fieldNames())


@pytest.fixture()
def bucketed(spark, scratch, sf0001):
    root = f"{scratch}/store"
    save_store(load_store(spark, sf0001), root, copy=True, bucket_rows=16)
    return root


def test_a_small_upload_writes_only_the_buckets_it_touches(spark, bucketed, sf0001):
    before = parquet_files(bucketed)
    was = load_store(spark, bucketed)
    old = {t: {r["id"]: r for r in records(was.table(t))} for t in STORE_TABLES}
    known = next(r for r in old["people"].values() if r["primary_email"] and r["id"] > 40)
    course = next(iter(old["courses"].values()))["name"]
    feed = spark.read.parquet(f"{sf0001}/feed_rows.parquet")
    # Made-up upload: one stored person with a new city, one new person, one invalid line.
    line = {"upload_id": 10**6, "course": course, "received_at": feed.agg({"received_at": "max"}).first()[0], "batch_type": "public"}
    lines = [line | {"line_no": 1, "primary_email": known["primary_email"], "city": "Made-up City"},
             line | {"line_no": 2, "primary_email": "made-up@example.org"}, line | {"line_no": 3, "primary_email": None}]
    apply_uploads(spark, bucketed, spark.createDataFrame([tuple(x.get(c) for c in feed.columns) for x in lines], feed.schema))
    now = load_store(spark, bucketed)
    written = {t: [f for f in parquet_files(bucketed) - before if f"/{t}.parquet/" in f] for t in STORE_TABLES}
    assert len(written["people"]) == 2 and not written["courses"]  # the stored person's bucket and the last one
    assert all(len(written[t]) == 1 for t in ("people_emails", "batches", "enrollments"))
    assert len(now.files["people"]["buckets"]) > 10 and parquet_files(bucketed) >= before
    new = {t: {r["id"]: r for r in records(now.table(t))} for t in STORE_TABLES}
    listed = {(r["table_name"], r["id"]): r["change"] for r in spark.read.parquet(now.files["changed_rows"]).collect()}
    assert listed == {
        (t, i): "changed" if i in old[t] else "new" for t in STORE_TABLES for i, r in new[t].items() if old[t].get(i) != r
    }
    assert listed["people", known["id"]] == "changed" and all(set(old[t]) <= set(new[t]) for t in STORE_TABLES)
    assert [r["line_no"] for r in spark.read.parquet(now.files["quarantine"]).collect()] == [3]


def test_changes_from_a_plain_folder_equal_a_whole_write(spark, scratch, sf0001):
    """The newest file applied to plain tables, to buckets, and written whole gives one store."""
    upload = latest_upload(spark.read.parquet(f"{sf0001}/feed_rows.parquet"))
    assert upload.select("upload_id").distinct().count() == 1
    apply_uploads(spark, sf0001, upload, f"{scratch}/plain")
    save_store(load_store(spark, sf0001), f"{scratch}/small", copy=True, bucket_rows=7)
    apply_uploads(spark, f"{scratch}/small", upload)
    save_store(load_store(spark, f"{scratch}/plain"), f"{scratch}/whole", copy=True)
    people = spark.read.parquet(f"{sf0001}/person_edits.parquet")
    for root in ("plain", "small", "whole"):  # a second change on top, which deletes rows too
        save_store(edits.apply_person_edits(load_store(spark, f"{scratch}/{root}"), people), f"{scratch}/{root}")
    for table in STORE_TABLES:
        assert rows_of(spark, f"{scratch}/plain", table) == rows_of(spark, f"{scratch}/whole", table) == rows_of(spark, f"{scratch}/small", table)


def test_the_newest_file_lists_its_changes(spark, sf0001, scratch):
    listed = apply_latest_upload(spark, sf0001)
    assert listed.columns == ["table_name", "id", "change"] and listed.count() == listed.select("table_name", "id").distinct().count()
    apply_uploads(spark, sf0001, latest_upload(spark.read.parquet(f"{sf0001}/feed_rows.parquet")), scratch)
    again = load_store(spark, scratch)
    tables = {t: again.table(t) for t in STORE_TABLES}  # without the ledger, so that the file applies again
    save_store(Store(**tables), f"{scratch}/again")
    apply_uploads(spark, f"{scratch}/again", latest_upload(spark.read.parquet(f"{sf0001}/feed_rows.parquet")))
    assert spark.read.parquet(load_store(spark, f"{scratch}/again").files["changed_rows"]).count() == 0


def test_required_columns_are_required_in_the_files(bucketed):
    for file in parquet_files(bucketed):
        table = file.split("/")[-3].removesuffix(".parquet")
        columns = pq.ParquetFile(file).schema
        found = {columns.column(k).name: columns.column(k).max_definition_level == 0 for k in range(len(columns))}
        assert found == {f.name: not f.nullable for f in STORE_SCHEMAS[table]}, file


@pytest.mark.parametrize("row", [(None, 1, 1, 0), (10**6, None, 1, 0), (10**6, 1, 1, None)])
def test_a_null_in_a_required_column_fails_the_commit(spark, bucketed, row):
    store, before = load_store(spark, bucketed), rows_of(spark, bucketed, "enrollments")
    added = spark.createDataFrame([row], "id long, person_id long, batch_id long, attended int")
    for c in ("fee_waiver", "organization", "phone", "domain", "notes"):
        added = added.withColumn(c, added["id"].cast("string"))
    with pytest.raises(Exception, match="must not be NULL"):
        save_store(store.change(enrollments=Change(added=added)), bucketed)
    assert rows_of(spark, bucketed, "enrollments") == before


def test_lookups_read_only_the_buckets_of_their_ids(spark, bucketed):
    store = load_store(spark, bucketed)
    ids = spark.createDataFrame([(1_000_003,), (1_000_040,), (1_000_041,), (10**9,)], "id long")
    near = store.near("people", ids)
    assert {r["id"] for r in near.join(ids, "id").collect()} == {1_000_003, 1_000_040, 1_000_041}
    assert len(near.inputFiles()) == 2 < len(store.people.inputFiles())
