"""Search and report jobs against their reference SQL at sf0.01."""

import pytest

from rollbook.plans import reports, reports_sql, search, search_sql
from tests.oracle import assert_same

CASES = [
    (search.search_text, search_sql.PEOPLE_MATCHING_TEXT_SQL),
    (search.search_course, search_sql.PEOPLE_IN_COURSE_SQL),
    (search.search_waiver, search_sql.PEOPLE_WITH_WAIVER_TEXT_SQL),
    (search.search_no_waiver, search_sql.PEOPLE_WITHOUT_WAIVER_SQL),
    (search.search_has_cert, search_sql.PEOPLE_WITH_CERT_SQL),
    (search.search_missing_cert, search_sql.PEOPLE_MISSING_CERT_SQL),
    (search.search_batch_type, search_sql.PEOPLE_IN_BATCH_TYPE_SQL),
    (search.search_country, search_sql.PEOPLE_IN_COUNTRY_SQL),
    (search.search_start_range, search_sql.PEOPLE_STARTING_IN_RANGE_SQL),
    (search.search_people, search_sql.PEOPLE_MEETING_ALL_FILTERS_SQL),
    (search.preset_scholarship_cert, search_sql.SCHOLARSHIP_WITH_CERT_SQL),
    (search.preset_discount, search_sql.DISCOUNT_SQL),
    (search.preset_no_cert, search_sql.NO_CERT_SQL),
    (search.preset_multi_course, search_sql.MULTI_COURSE_SQL),
    (search.lookup_by_key, search_sql.PEOPLE_NAMED_BY_MERGE_REQUESTS_SQL),
    (search.person_activity, search_sql.ACTIVITY_ROWS_SQL),
    (reports.batch_details, reports_sql.BATCHES_WITH_COURSE_SQL),
    (reports.report_labels, reports_sql.REPORT_LABELS_SQL),
    (reports.course_list, reports_sql.COURSE_LIST_SQL),
    (reports.person_emails, reports_sql.EMAILS_PRIMARY_FIRST_SQL),
    (reports.result_counts, reports_sql.ENROLLMENTS_PER_PERSON_SQL),
    (reports.dashboard_stats, reports_sql.HEADLINE_COUNTS_SQL),
    (reports.table_counts, reports_sql.TABLE_ROW_COUNTS_SQL),
    (reports.enrollments_by_country, reports_sql.COUNTRY_TOTALS_SQL),
    (reports.country_bands, reports_sql.COUNTRY_BANDS_SQL),
    (reports.country_coverage, reports_sql.COUNTRY_COVERAGE_SQL),
    (reports.course_summary, reports_sql.COURSE_BATCH_AND_ENROLLMENT_COUNTS_SQL),
    (reports.batch_summary, reports_sql.BATCH_ENROLLMENT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_dir

    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


def test_cleaning_jobs_match_sql(spark):
    from rollbook.plans import cleaning, cleaning_sql, ingest
    from tests.conftest import data_dir

    root = data_dir("odd")
    for job, sql in [
        (cleaning.clean_strings, cleaning_sql.TRIMMED_FEED_SQL),
        (cleaning.parse_attended, cleaning_sql.ATTENDED_FLAG_SQL),
        (cleaning.default_batch_type, cleaning_sql.RESOLVED_BATCH_TYPE_SQL),
        (cleaning.clean_certificate_ids, cleaning_sql.CERTIFICATE_IDS_SQL),
        (cleaning.split_valid_rows, cleaning_sql.VALID_ROWS_SQL),
        (cleaning.feed_reject_report, cleaning_sql.REJECTED_ROWS_SQL),
        (cleaning.drop_empty_columns, cleaning_sql.EMPTY_COLUMNS_SQL),
        (ingest.bulk_report, cleaning_sql.BULK_COUNTS_SQL),
    ]:
        assert_same(job(spark, root), root, sql)


def _store(spark, **rows):
    """A store of made-up rows, each given as a dict of the columns that matter."""
    from rollbook.schema import STORE_SCHEMAS, STORE_TABLES
    from rollbook.store import Store

    table = lambda t: [tuple(r.get(c) for c in STORE_SCHEMAS[t].names) for r in rows.get(t, [])]
    return Store(**{t: spark.createDataFrame(table(t), STORE_SCHEMAS[t]) for t in STORE_TABLES})


def test_history_lists_latest_start_first(spark):
    from rollbook.operators.reports import enrollment_details, enrollment_history

    store = _store(
        spark,
        people=[{"id": 1, "first_name": "Ann", "last_name": "Bo"}, {"id": 2, "last_name": "Cy"}],
        courses=[{"id": 5, "name": "Maps"}],
        batches=[{"id": k, "course_id": 5, "batch_type": "public", "start_date": d}
                 for k, d in ((7, "2024-01-01"), (8, "2024-05-01"), (9, None))],
        enrollments=[{"id": k, "person_id": p, "batch_id": b, "attended": 1}
                     for k, p, b in ((1, 1, 7), (2, 1, 9), (3, 1, 8), (4, 2, 8))],
        certifications=[{"id": 6, "person_id": 1, "batch_id": 8, "certificate_id": "C-1"}],
    )
    seen = [(r["person_id"], r["id"], r["course_name"], r["start_date"], r["certificate_id"], r["cert_id"])
            for r in enrollment_history(store).collect()]
    assert seen == [
        (1, 3, "Maps", "2024-05-01", "C-1", 6), (1, 1, "Maps", "2024-01-01", None, None),
        (1, 2, "Maps", None, None, None), (2, 4, "Maps", "2024-05-01", None, None),
    ]
    named = {(r["id"], r["first_name"], r["last_name"]) for r in enrollment_details(store).collect()}
    assert named == {(1, "Ann", "Bo"), (2, "Ann", "Bo"), (3, "Ann", "Bo"), (4, None, "Cy")}


def test_choice_filters_are_compared_as_given(spark):
    from rollbook.operators.search import search_people

    store = _store(
        spark,
        people=[{"id": 1}, {"id": 2}],
        courses=[{"id": 5, "name": "Maps"}],
        batches=[{"id": 7, "course_id": 5, "batch_type": "public"}, {"id": 8, "course_id": 5, "batch_type": "public "}],
        enrollments=[{"id": k, "person_id": k, "batch_id": 6 + k, "attended": 0} for k in (1, 2)],
    )
    assert [r["id"] for r in search_people(store, batch_type="public ").collect()] == [2]


def test_constraint_audit_counts_a_repeated_key(spark):
    from rollbook.operators.constraints import check_constraints

    total = lambda *names: sum(
        r[-1] for r in check_constraints(_store(spark, courses=[{"id": k, "name": n} for k, n in enumerate(names)])).collect()
    )
    assert total("Maps", "GIS") == 0
    assert total("Maps", "Maps") > 0
