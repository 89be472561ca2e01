"""Edge cases on small hand-built tables, including odd rows."""

from pyspark.sql import functions as F

from rollbook.functions.text import like_contains
from rollbook.operators import reports, search
from rollbook.operators.cleaning import BULK, UPLOAD
from rollbook.operators.ingest import ingest
from rollbook.schema import STORE_SCHEMAS, STORE_TABLES
from rollbook.store import Store, empty_store


def _store(spark, **tables):
    parts = {t: spark.createDataFrame(tables.get(t, []), STORE_SCHEMAS[t]) for t in STORE_TABLES}
    return Store(**parts)


def test_like_contains_wildcards_backslash_and_ascii_case(spark):
    df = spark.createDataFrame([("axb",), ("a\\b",), ("É",), (None,), ("ABC",)], "s string")
    got = {
        r["s"]: (r["u"], r["b"], r["e"], r["c"])
        for r in df.select(
            "s",
            like_contains("s", "a_b").alias("u"),
            like_contains("s", "a\\b").alias("b"),
            like_contains("s", "é").alias("e"),
            like_contains("s", "abc").alias("c"),
        ).collect()
    }
    assert got["axb"] == (True, False, False, False)
    assert got["a\\b"] == (True, True, False, False)
    assert got["É"] == (False, False, False, False)
    assert got[None] == (False, False, False, False)
    assert got["ABC"] == (False, False, False, True)


def test_null_last_name_is_found_by_email_only(spark):
    people = [
        (1, "Zed", None, "q@x.test", None, None, None, None, None, None),
        (2, "Zed", "Zed", "zz@x.test", None, None, None, None, None, None),
    ]
    store = _store(spark, people=people)
    assert [r["id"] for r in search.search_people(store, q="zed").collect()] == [2]
    assert [r["id"] for r in search.search_people(store, q="q@x").collect()] == [1]


def test_names_sort_by_bytes_with_null_first(spark):
    people = [
        (1, "abe", None, "a@x", None, None, None, None, None, None),
        (2, None, None, "b@x", None, None, None, None, None, None),
        (3, "Zoe", None, "c@x", None, None, None, None, None, None),
        (4, "Zoe", None, "d@x", None, None, None, None, None, None),
    ]
    store = _store(spark, people=people)
    assert [r["id"] for r in search.search_people(store).collect()] == [2, 3, 4, 1]


def test_negative_filters_match_people_without_enrollments_until_a_course_filter(spark):
    people = [(1, "A", "B", "a@x", None, None, None, None, None, None)]
    store = _store(spark, people=people, courses=[(1, "Maps", None)])
    assert search.search_people(store, waiver="none").count() == 1
    assert search.search_people(store, has_cert="no").count() == 1
    assert search.search_people(store, has_cert="no", course=1).count() == 0


def test_filters_apply_to_the_same_enrollment(spark):
    people = [(1, "A", "B", "a@x", None, None, None, None, None, None)]
    batches = [(1, 1, "public", "2024-01-01", None, None), (2, 1, "public", "2024-02-01", None, None)]
    enrollments = [(1, 1, 1, 1, "Scholarship", None, None, None, None), (2, 1, 2, 1, None, None, None, None, None)]
    certs = [(1, 1, 2, "C-1", None, None)]
    store = _store(spark, people=people, courses=[(1, "Maps", None)], batches=batches,
                   enrollments=enrollments, certifications=certs)
    assert search.preset(store, "scholarship_cert").count() == 0
    assert search.search_people(store, has_cert="yes").count() == 1
    assert search.search_people(store, has_cert="no").count() == 1


def test_start_range_compares_text(spark):
    people = [(1, "A", "B", "a@x", None, None, None, None, None, None)]
    batches = [(1, 1, "public", "TBD", None, None)]
    enrollments = [(1, 1, 1, 1, None, None, None, None, None)]
    store = _store(spark, people=people, courses=[(1, "Maps", None)], batches=batches, enrollments=enrollments)
    assert search.search_people(store, start_from="2024-01-01").count() == 1
    assert search.search_people(store, start_to="2024-12-31").count() == 0


def test_country_bands_at_every_boundary(spark):
    totals = [0, 1, 4, 5, 14, 15, 39, 40, 99, 100, 249, 250]
    counts = spark.createDataFrame([(f"c{t}", t) for t in totals if t], "country string, total long")
    listed = spark.createDataFrame([(f"c{t}",) for t in totals], "country_name string")
    got = {r["country"]: r["band"] for r in reports.country_bands(counts, listed).collect()}
    assert [got[f"c{t}"] for t in totals] == [0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6]


def test_country_json_of_nothing_is_an_empty_object(spark):
    empty = spark.createDataFrame([], "country string, total long")
    assert reports.country_json(empty).collect()[0]["json"] == "{}"


# A made-up upload for the test: padded and mixed-case addresses, NA tokens,
# text dates, blank required cells and a row repeated in two files.
DIRTY = [
    ("Ana", " ana@x.test ", "Lima", "Peru", "Maps", None, "March 5,2024", "03/06/2024", "Yes", "Scholarship", "-", "a2@x.test"),
    (None, "ana@x.test", "Cusco", None, "Maps", "public", "2024-03-05", "2024-03-06", "no", "Discount", "C-1", None),
    ("Ana", "ANA@x.test", None, "NA", "Maps", "private", "13/04/2024", "14/04/2024", "TRUE", None, None, None),
    ("Ben", "a2@x.test", None, "Chile", "Stats", None, "TBD", None, "y", None, "C-2", "ana@x.test"),
    ("Cy", "cy@x.test", None, None, "Stats", None, "TBD", None, "1", "None", None, None),
    ("Di", None, None, None, "Maps", None, None, None, None, None, None, None),
    ("Ed", "ed@x.test", None, None, None, None, None, None, None, None, None, None),
]
DIRTY_COLS = (
    "first_name primary_email city country course batch_type start_date end_date attended fee_waiver "
    "certificate_id secondary_email"
).split()


def _dirty_feed(spark):
    import datetime

    when = datetime.datetime(2024, 1, 1)
    rows = [(7, i + 1, when, "dirty.csv", "public", *r) for i, r in enumerate(DIRTY)]
    schema = "upload_id long, line_no int, received_at timestamp, source_name string, form_batch_type string, " + ", ".join(
        f"{c} string" for c in DIRTY_COLS
    )
    return spark.createDataFrame(rows, schema)


def test_dirty_feed_in_both_modes(spark):
    feed = _dirty_feed(spark)
    up = ingest(empty_store(spark), feed, UPLOAD)
    people = {r["primary_email"]: r for r in up.store.people.collect()}
    assert sorted(people) == ["ANA@x.test", "a2@x.test", "ana@x.test", "cy@x.test"]
    assert (people["ana@x.test"]["city"], people["ana@x.test"]["country"]) == ("Cusco", "Peru")
    assert people["ANA@x.test"]["country"] == "NA"
    emails = {r["email"]: (r["person_id"], r["is_primary"]) for r in up.store.people_emails.collect()}
    assert emails["a2@x.test"] == (people["ana@x.test"]["id"], 0)
    starts = sorted(r["start_date"] for r in up.store.batches.collect())
    assert starts == ["2024-03-05", "2024-04-13", "TBD"]
    assert sorted(r["attended"] for r in up.store.enrollments.collect()) == [0, 1, 1, 1]
    assert sorted(r["certificate_id"] for r in up.store.certifications.collect()) == ["C-1", "C-2"]
    report = up.upload_report.collect()[0]
    assert (report["new_people"], report["existing_people"], report["new_enrollments"], report["skipped"]) == (4, 1, 4, 3)

    bulk = ingest(empty_store(spark), feed, BULK)
    bpeople = {r["primary_email"]: r for r in bulk.store.people.collect()}
    assert bpeople["ANA@x.test"]["country"] is None
    assert all(r["is_primary"] == 1 for r in bulk.store.people_emails.collect())
    assert sorted(r["certificate_id"] for r in bulk.store.certifications.collect()) == ["-", "C-2"]
    waivers = sorted(map(repr, (r["fee_waiver"] for r in bulk.store.enrollments.collect())))
    assert waivers == sorted(map(repr, ["Scholarship", None, None, None]))
    assert [tuple(r) for r in bulk.bulk_report.collect()] == [(5, 3)]


def test_ingesting_in_two_parts_equals_one_ingest(spark):
    feed = _dirty_feed(spark)
    first, second = feed.filter(F.col("line_no") <= 3), feed.filter(F.col("line_no") > 3)
    once = ingest(empty_store(spark), feed).store
    mid = ingest(empty_store(spark), first).store
    twice = ingest(mid, second).store
    for t in STORE_TABLES:
        cols = STORE_SCHEMAS[t].fieldNames()
        a = sorted(map(repr, (tuple(r) for r in once.table(t).select(*cols).collect())))
        b = sorted(map(repr, (tuple(r) for r in twice.table(t).select(*cols).collect())))
        assert a == b, t


def test_roster_lists_enrollees_by_name_with_their_certificate(spark):
    # Made-up people and classes.
    blank = (None,) * 6
    people = [(1, "Zoe", "A", "z@x", *blank), (2, "Ann", "B", "a@x", *blank), (3, None, "C", None, *blank)]
    enrollments = [(10, 1, 7, 1, "Discount", "Org", None, None, None), (11, 2, 7, 0, None, "", None, None, None),
                   (12, 3, 7, 1, "", None, None, None, None), (13, 1, 8, 0, None, None, None, None, None), (14, 99, 7, 1, *(None,) * 5)]
    certificates = [(20, 2, 7, "C-2", None, None), (21, 1, 8, None, None, None), (22, 2, 8, "other batch", None, None)]
    store = _store(spark, people=people, enrollments=enrollments, certifications=certificates)
    rows = [tuple(r) for r in reports.batch_roster(store).collect()]
    seven = [r for r in rows if r[1] == 7]
    assert seven == [
        (12, 7, 1, "", None, None, "C", None, 3, None),
        (11, 7, 0, None, "", "Ann", "B", "a@x", 2, "C-2"),
        (10, 7, 1, "Discount", "Org", "Zoe", "A", "z@x", 1, None),
    ]
    assert [r for r in rows if r[1] == 8] == [(13, 8, 0, None, None, "Zoe", "A", "z@x", 1, None)] and len(rows) == 4
    only = reports.batch_roster(store, spark.createDataFrame([(8,)], "batch_id long")).collect()
    assert [r["id"] for r in only] == [13]


def test_duplicate_keys_keep_letters_of_any_script(spark):
    from rollbook.operators.duplicates import block_keys

    blank = (None,) * 6
    people = [(1, "A", "B", "мария.7@x", *blank), (2, "C", "D", "иван7@y", *blank), (3, "E", "F", "Иван-7@z", *blank)]
    keys = block_keys(spark.createDataFrame(people, STORE_SCHEMAS["people"])).filter("key_name = 'email_local'")
    assert {r["id"]: r["key"] for r in keys.collect()} == {1: "мария7", 2: "иван7", 3: "иван7"}
