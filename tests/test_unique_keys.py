"""Edits of unique keys against a model that applies them one at a time, on made-up rows."""

import random

import pytest

from rollbook.operators import edits as ops
from rollbook.schema import STORE_SCHEMAS, STORE_TABLES
from rollbook.store import Store


def one_at_a_time(rows, edits):
    held, outcomes = dict(rows), {}
    for seq, row, key in sorted(edits):
        outcomes[seq] = key is None or all(other == row or name != key for other, name in held.items())
        if outcomes[seq]:
            held[row] = key
    return outcomes


def test_a_chain_of_renames_frees_each_name(spark):
    """Course 1 leaves its name, then course 2 takes it, and so on; one late rename still clashes."""
    n = 50
    courses = [(k, f"Course {k}", None) for k in range(1, n + 1)] + [(99, "Fixed", "never edited")]
    renames = [(k, k, f"Course {k - 1}" if k > 1 else "Away", "moved") for k in range(1, n + 1)]
    renames += [(5, 100, "Fixed", "taken"), (6, 101, None, "no name"), (7, 102, "course 1", "case differs"), (500, 103, "x", "no such course")]
    empty = {t: spark.createDataFrame([], STORE_SCHEMAS[t]) for t in STORE_TABLES if t != "courses"}
    store = Store(courses=spark.createDataFrame(courses, STORE_SCHEMAS["courses"]), **empty)
    edits = spark.createDataFrame(renames, "id long, edit_seq long, name string, description string")
    got = {r["id"]: (r["name"], r["description"], r["rejected"]) for r in ops.update_courses(store, edits).collect()}
    want = {k: (name, "moved", k in (5, 6)) for k, _, name, _ in renames[:n]}
    assert got == want | {7: ("course 1", "case differs", False), 99: ("Fixed", "never edited", False)}


def test_one_course_may_hold_most_batch_edits(spark):
    draw = random.Random(4)
    n = 3000
    batches = [(k, 1, "public", f"d{k}", "e", None) for k in range(n)]
    posted = [(draw.randrange(n), seq, f"d{draw.randrange(2 * n)}", "e", None) for seq in range(2 * n)]
    empty = {t: spark.createDataFrame([], STORE_SCHEMAS[t]) for t in STORE_TABLES if t != "batches"}
    store = Store(batches=spark.createDataFrame(batches, STORE_SCHEMAS["batches"]), **empty)
    edits = spark.createDataFrame(posted, "id long, edit_seq long, start_date string, end_date string, notes string")
    held, holder, want = {k: f"d{k}" for k in range(n)}, {f"d{k}": k for k in range(n)}, {}
    for row, seq, start, _, _ in posted:
        want[seq] = holder.get(start, row) == row
        if want[seq]:
            holder.pop(held[row])
            held[row], holder[start] = start, row
    assert {r["edit_seq"]: r["accepted"] for r in ops.batch_edit_outcomes(store, edits).collect()} == want
