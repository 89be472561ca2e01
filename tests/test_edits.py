"""Edit operators against the one-edit-at-a-time model, on whole test tables."""

import pytest

from rollbook.operators import edits as ops
from rollbook.schema import STORE_SCHEMAS, STORE_TABLES
from rollbook.store import load_store
from tests import sequential
from tests.conftest import data_dir
from tests.test_ingest import as_rows, model_rows, records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def _store_records(store, tables):
    return {t: records(store.table(t)) for t in tables}


def test_person_edits(spark, root):
    store = load_store(spark, root)
    edits = spark.read.parquet(f"{root}/person_edits.parquet")
    want = sequential.person_edits(_store_records(store, ["people", "people_emails"]), records(edits))
    got = ops.apply_person_edits(store, edits)
    for t in ("people", "people_emails"):
        cols = STORE_SCHEMAS[t].fieldNames()
        assert as_rows(got.table(t), cols) == model_rows(want[t], cols), t


def test_enrollment_edits(spark, root):
    store = load_store(spark, root)
    edits = spark.read.parquet(f"{root}/enrollment_edits.parquet")
    want = sequential.enrollment_edits(_store_records(store, ["enrollments", "certifications"]), records(edits))
    got = ops.apply_enrollment_edits(store, edits)
    for t in ("enrollments", "certifications"):
        cols = STORE_SCHEMAS[t].fieldNames()
        assert as_rows(got.table(t), cols) == model_rows(want[t], cols), t


def test_batch_edits(spark, root):
    store = load_store(spark, root)
    edits = spark.read.parquet(f"{root}/batch_edits.parquet")
    want = sequential.batch_edits(_store_records(store, ["batches"]), records(edits))
    outcomes = ops.batch_edit_outcomes(store, edits)
    got = ops.update_batches(store, edits, outcomes)
    cols = STORE_SCHEMAS["batches"].fieldNames()
    assert as_rows(got, cols) == model_rows(want["batches"], cols)
    assert sorted(r["edit_seq"] for r in outcomes.filter("NOT accepted").collect()) == sorted(want["rejected"])


def test_batch_edit_clash_is_rejected(spark):
    from rollbook.store import Store

    batches = spark.createDataFrame(
        [(1, 1, "public", "2024-01-01", "2024-01-02", None), (2, 1, "public", "2024-02-01", "2024-02-02", None),
         (3, 1, "public", None, None, None)],
        STORE_SCHEMAS["batches"],
    )
    empty = {t: spark.createDataFrame([], STORE_SCHEMAS[t]) for t in STORE_TABLES if t != "batches"}
    store = Store(batches=batches, **empty)
    edits = spark.createDataFrame(
        [(2, 10, "2024-01-01", "2024-01-02", "clash"), (3, 11, "2024-03-01", "2024-03-02", "ok"),
         (1, 12, "2024-05-01", "2024-05-02", "moves away"), (2, 13, "2024-01-01", "2024-01-02", "now free"),
         (3, 14, None, None, "nulls never clash")],
        "id long, edit_seq long, start_date string, end_date string, notes string",
    )
    outcomes = {r["edit_seq"]: r["accepted"] for r in ops.batch_edit_outcomes(store, edits).collect()}
    assert outcomes == {10: False, 11: True, 12: True, 13: True, 14: True}


def test_one_person_with_many_addresses_and_edits(spark):
    """Made-up edits: one person edits a thousand times and lists addresses that others want too."""
    import random

    from rollbook.schema import STORE_SCHEMAS as S
    from rollbook.store import Store

    draw = random.Random(6)
    blank = (None,) * 7
    people = [(p, None, None, f"own{p}@t", *blank[1:]) for p in range(1, 5)]
    emails = [(k, 1 if k < 1000 else 2 + k % 3, f"a{k}@t", 0) for k in range(1, 1201)] + [(1300 + p, p, f"own{p}@t", 1) for p in range(1, 5)]
    edits = [(1 if k % 10 else 2 + k % 3, k, [f"a{draw.randrange(1, 1400)}@t" for _ in range(draw.randrange(4))]) for k in range(1000)]
    tables = {t: spark.createDataFrame([], S[t]) for t in STORE_TABLES}
    tables |= {"people": spark.createDataFrame(people, S["people"]), "people_emails": spark.createDataFrame(emails, S["people_emails"])}
    columns = ", ".join(f"{c} string" for c in ops.PROFILE_FIELDS)
    table = spark.createDataFrame([(p, s, *[None] * 8, e) for p, s, e in edits], f"id long, edit_seq long, {columns}, emails array<string>")
    want = sequential.person_edits({t: records(tables[t]) for t in ("people", "people_emails")}, records(table))
    cols = S["people_emails"].fieldNames()
    assert as_rows(ops.replace_secondary_emails(Store(**tables), table), cols) == model_rows(want["people_emails"], cols)
