"""Approximate statistics within their stated error, and duplicate suggestions."""

from rollbook.plans import cohorts
from rollbook.plans.cleaning_sql import strip
from tests.conftest import data_dir
from tests.oracle import rows_of_sql

VALID = f"""
SELECT {strip('course')} AS course, {strip('primary_email')} AS email FROM feed_rows
WHERE {strip('course')} IS NOT NULL AND {strip('primary_email')} IS NOT NULL
"""


def test_distinct_participants_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = dict(rows_of_sql(root, f"SELECT course, count(DISTINCT email) FROM ({VALID}) GROUP BY course"))
    got = {r["course"]: r["participants_est"] for r in cohorts.approx_distinct_participants(spark, root).collect()}
    assert set(got) == set(exact)
    for course, n in exact.items():
        assert abs(got[course] - n) <= 0.05 * n, course


def test_top_courses_within_error(spark):
    root = data_dir("sf0.01")
    counts = sorted(rows_of_sql(root, f"SELECT course, count(*) FROM ({VALID}) GROUP BY course"), key=lambda r: -r[1])
    n = sum(c for _, c in counts)
    tenth = counts[9][1]
    got = {r["course"]: r["rows_est"] for r in cohorts.approx_top_courses(spark, root).collect()}
    assert len(got) <= 10
    exact = dict(counts)
    for course, c in counts:
        if c > tenth + 0.001 * n:
            assert course in got
    for course, est in got.items():
        assert abs(est - exact[course]) <= 0.001 * n


def test_suggestions_link_case_variants_without_all_pairs(spark):
    from rollbook.operators.duplicates import suggest_pairs
    from rollbook.schema import STORE_SCHEMAS, STORE_TABLES
    from rollbook.store import Store

    # Made-up people for the test: one address in three spellings, one namesake pair.
    rows = [
        (1, "Ana", "Ruiz", "ana.ruiz@x.test", "+51 555 1234567", None, "Peru", None, None, None),
        (2, "Ana", "Ruiz", "ANA.RUIZ@x.test", None, None, None, None, None, None),
        (3, "A", "R", " Ana.Ruiz@x.test ", None, None, None, None, None, None),
        (4, "Ben", "Ola", "ben@x.test", "555-1234567", None, None, None, None, None),
        (5, "Ben", "Ola", "b.ola@y.test", "(555) 123 4567", None, None, None, None, None),
        (6, "Cy", "Kim", "cy@x.test", None, None, None, None, None, None),
    ]
    tables = {t: spark.createDataFrame([], STORE_SCHEMAS[t]) for t in STORE_TABLES}
    tables["people"] = spark.createDataFrame(rows, STORE_SCHEMAS["people"])
    store = Store(**tables)
    accepted = spark.createDataFrame([(1, 1, 2)], "request_id long, keep_id long, drop_id long")
    requested = accepted
    got = {(r["keep_id"], r["drop_id"]): r for r in suggest_pairs(store, accepted, requested).collect()}
    assert (1, 3) in got and (4, 5) in got
    assert (1, 2) not in got
    assert all(k < d for k, d in got)
    assert not any(6 in pair for pair in got)
    assert got[(1, 3)]["score"] > 0.5


def test_suggestions_keep_everyone_linked_after_requests(spark):
    from rollbook.operators.duplicates import suggest_pairs
    from rollbook.schema import STORE_SCHEMAS, STORE_TABLES
    from rollbook.store import Store

    # Made-up people for the test: five share an address; the second and third also share name and phone.
    names = {1: ("A", "R", None), 2: ("Ana", "Ruiz", "555-1234567"), 3: ("Ana", "Ruiz", "5551234567"), 4: ("B", "S", None), 5: ("C", "T", None)}
    rows = [(k, first, last, "team@x.test", phone, None, None, None, None, None) for k, (first, last, phone) in names.items()]
    tables = {t: spark.createDataFrame([], STORE_SCHEMAS[t]) for t in STORE_TABLES}
    tables["people"] = spark.createDataFrame(rows, STORE_SCHEMAS["people"])
    requested = spark.createDataFrame([(1, 1, 2), (2, 4, 1), (3, 2, 4)], "request_id long, keep_id long, drop_id long")
    got = {(r["keep_id"], r["drop_id"]): r["keys"] for r in suggest_pairs(Store(**tables), requested, requested).collect()}
    assert set(got) == {(1, 3), (1, 5), (2, 3), (3, 4)}
    assert got[(2, 3)] == ["email_ci", "email_local", "name_phone"]
