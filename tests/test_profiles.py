"""Person profiles and the CSV export job on the test tables."""

from rollbook.plans import reports
from tests.conftest import data_dir
from tests.oracle import rows_of_sql


def test_profiles_hold_each_history_in_order(spark):
    root = data_dir("odd")
    profiles = reports.person_profiles(spark, root).collect()
    want = rows_of_sql(root, "SELECT count(*) FROM people")[0][0]
    assert len(profiles) == want
    history = {r[0]: r[1] for r in rows_of_sql(root, """
        SELECT e.person_id, count(*) FROM enrollments e JOIN batches b ON b.id = e.batch_id
        JOIN courses c ON c.id = b.course_id GROUP BY e.person_id""")}
    for p in profiles:
        assert len(p["history"]) == history.get(p["id"], 0)
        starts = [h["start_date"] for h in p["history"]]
        known = [s for s in starts if s is not None]
        assert known == sorted(known, reverse=True)
        assert starts[len(known):] == [None] * (len(starts) - len(known))
        flags = [e["is_primary"] for e in p["emails"]]
        assert flags == sorted(flags, reverse=True)


def test_export_round_trip_keeps_the_cohort(spark):
    from rollbook.plans import search

    root = data_dir("sf0.01")
    exported = reports.export_people_csv(spark, root)
    cohort = search.preset_scholarship_cert(spark, root)
    got = sorted((r["ID"], r["Email"]) for r in exported.collect())
    want = sorted((str(r["id"]), r["primary_email"]) for r in cohort.collect())
    assert got == want
