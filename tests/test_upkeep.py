"""Store upkeep, change log, course clean-up and learner reports against row-at-a-time models."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rollbook.functions.text import WHITESPACE
from rollbook.operators.changes import profile_changes
from rollbook.operators.edits import PROFILE_FIELDS
from rollbook.operators.same_courses import enrollments_by_course, merge_duplicate_courses
from rollbook.plans import learners, learners_sql
from rollbook.schema import FEED_ORIGIN_COLUMNS, PERSON_FIELDS, STORE_SCHEMAS, STORE_TABLES, TEMPLATE_COLUMNS
from rollbook.store import Store, load_store
from rollbook.streaming.profiles import ProfileUpdater
from tests import sequential
from tests.conftest import data_dir
from tests.oracle import assert_same
from tests.test_ingest import as_rows, records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def _table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


def test_learner_reports_match_sql(spark, root):
    assert_same(learners.course_combinations(spark, root), root, learners_sql.COURSE_COMBINATIONS_SQL)
    assert_same(learners.returning_learners(spark, root), root, learners_sql.RETURNING_LEARNERS_SQL)


def _replay(people, feed, edits=()):
    """Apply uploads and edits by time; returns the people by id and every value that an upload changed."""
    people = {r["id"]: dict(r) for r in sorted(people, key=lambda r: r["id"])}
    stored, by_email, changes = set(people), {}, []
    for r in people.values():
        if r["primary_email"] is not None:
            by_email.setdefault(r["primary_email"], r["id"])
    events = [((r["received_at"], 0, r["upload_id"], r["line_no"]), r) for r in feed]
    events += [((r["edited_at"], 1, r["edit_seq"], 0), r) for r in edits]
    for (_, kind, *_), r in sorted(events, key=lambda e: e[0]):
        if kind == 1:
            if r["id"] in stored:
                people[r["id"]].update({f: r[f] for f in PROFILE_FIELDS}, organization=r["organization"] or None)
            continue
        email = sequential.clean(r["primary_email"])
        if email is None or sequential.clean(r["course"]) is None:
            continue
        new = email not in by_email
        if new:
            by_email[email] = max(people, default=0) + 1
            people[by_email[email]] = dict.fromkeys(PERSON_FIELDS) | {"id": by_email[email], "primary_email": email}
        person = people[by_email[email]]
        for f in PERSON_FIELDS:
            value = sequential.clean(r[f])
            if value is not None and value != person[f]:
                if not new:
                    changes.append((r["upload_id"], r["line_no"], f, email, person[f], value))
                person[f] = value
    return people, changes


def test_change_log_matches_a_replay(spark, root):
    people, feed = load_store(spark, root).people, _table(spark, root, "feed_rows")
    _, want = _replay(records(people), records(feed))
    got = [tuple(r) for r in profile_changes(people, feed).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert want


@pytest.mark.parametrize("order", ["as stored", "edits first, in two portions and again"])
def test_streamed_profiles_match_a_replay(spark, root, scratch, order):
    people, feed, edits = load_store(spark, root).people, _table(spark, root, "feed_rows"), _table(spark, root, "person_edits")
    want, _ = _replay(records(people), records(feed), records(edits))
    updater = ProfileUpdater(people, os.path.join(scratch, "state"))
    assert updater.current().count() == people.count()
    if order == "as stored":
        updater.add_uploads(feed, 0)
        updater.add_edits(edits, 0)
    else:
        updater.add_edits(edits, 0)
        for part in (1, 0, 1):
            updater.add_uploads(feed.filter(f"upload_id % 2 = {part}"), part)
    cols = STORE_SCHEMAS["people"].fieldNames()
    assert as_rows(updater.current(), cols) == sorted((tuple(r[c] for c in cols) for r in want.values()), key=repr)


def test_portions_are_combined_once_for_stored_and_new_people(spark, scratch):
    # Made-up people for the test: one stored, one new.
    cells = {c: None for c in (*FEED_ORIGIN_COLUMNS, *TEMPLATE_COLUMNS)} | {"upload_id": 1, "received_at": datetime(2024, 1, 1), "course": "Maps"}
    lines = [cells | {"line_no": i, "primary_email": f"{name}@t", "city": "Lima"} for i, name in enumerate(("old", "new"), 1)]
    kinds = {"upload_id": "long", "line_no": "int", "received_at": "timestamp"}
    feed = spark.createDataFrame([tuple(r.values()) for r in lines], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in cells))
    people = spark.createDataFrame([(7, "old@t")], "id long, primary_email string")
    people = people.select("*", *[F.lit(None).cast("string").alias(f) for f in PROFILE_FIELDS])
    updater = ProfileUpdater(people, os.path.join(scratch, "state"))
    updater.add_uploads(feed, 0)
    current = updater.current()
    assert sorted((r["id"], r["primary_email"], r["city"]) for r in current.collect()) == [(7, "old@t", "Lima"), (8, "new@t", "Lima")]
    assert not [f for f in current.inputFiles() if "/state/uploaded/" in f]


def _unite(tables):
    """The course clean-up on plain rows."""
    def fold(name):
        spaced = "".join(" " if c in WHITESPACE else c for c in name)
        return " ".join(spaced.split()).lower()

    def keep(rows, key):
        kept, moved = {}, {}
        for r in sorted(rows, key=lambda r: r["id"]):
            moved[r["id"]] = kept.setdefault(key(r), r)["id"]
        return list(kept.values()), moved

    courses, course_of = keep(tables["courses"], lambda r: fold(r["name"]))
    for r in tables["batches"]:
        r["course_id"] = course_of.get(r["course_id"], r["course_id"])
    batches, batch_of = keep(tables["batches"], lambda r: (r["course_id"], r["batch_type"], r["start_date"], r["end_date"]))
    out = {"courses": courses, "batches": batches}
    for name in ("enrollments", "certifications"):
        for r in tables[name]:
            r["batch_id"] = batch_of.get(r["batch_id"], r["batch_id"])
        out[name], _ = keep(tables[name], lambda r: (r["person_id"], r["batch_id"]))
    return out


def test_duplicate_courses_become_one(spark, root):
    store = load_store(spark, root)
    names = ("courses", "batches", "enrollments", "certifications")
    want = _unite({t: [dict(r) for r in records(store.table(t))] for t in names})
    united, removed = merge_duplicate_courses(store)
    for t in names:
        cols = STORE_SCHEMAS[t].fieldNames()
        assert as_rows(united.table(t), cols) == sorted((tuple(r[c] for c in cols) for r in want[t]), key=repr), t
    gone = removed.groupBy("table_name").count().collect()
    assert {r["table_name"]: r["count"] for r in gone} == {
        t: n for t in names if (n := store.table(t).count() - len(want[t]))
    }
    assert merge_duplicate_courses(united)[1].count() == 0


def test_course_clean_up_keeps_enrollments_of_missing_batches(spark):
    rows = {
        "courses": [(1, "Maps", None), (2, " maps　", None), (3, "ma  ps", None)],
        "batches": [(10, 2, "public", None, None, None), (11, 1, "public", None, None, None), (12, 9, "public", "", None, None)],
        "enrollments": [(1, 5, 11, 1, *[None] * 5), (2, 5, 10, 0, *[None] * 5), (3, 5, 12, 0, *[None] * 5), (4, 5, 99, 0, *[None] * 5)],
        "certifications": [(1, 5, 11, "C", None, None)],
    }
    store = Store(**{t: spark.createDataFrame(rows.get(t, []), STORE_SCHEMAS[t]) for t in STORE_TABLES})
    got = sorted(tuple(r) for r in enrollments_by_course(merge_duplicate_courses(store)[0]).collect())
    assert got == [(1, 5, 10, 1, "Maps", "C"), (3, 5, 12, 9, None, None), (4, 5, 99, None, None, None)]
