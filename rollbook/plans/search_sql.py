"""Reference SQL for the search jobs, as plain SQL over the store tables.

Each statement states what its job returns; tests run it with DuckDB over the
same Parquet tables and compare.  ``ascii_contains`` is spelled out with
LIKE over ASCII-folded text so it means the same in any SQL engine.
"""

SELECTED_PEOPLE = """
SELECT id, first_name, last_name, primary_email, organization, city, country
FROM people WHERE {cond}
"""
NEVER_ENROLLED = "id NOT IN (SELECT person_id FROM enrollments)"
NO_WAIVER = "coalesce(fee_waiver, '') = ''"
CERTIFIED = "(SELECT person_id, batch_id FROM certifications WHERE certificate_id <> '') held USING (person_id, batch_id)"


def _enrolled(cond="true", join=""):
    """People with an enrollment row of which cond holds."""
    return f"id IN (SELECT person_id FROM enrollments {join} WHERE {cond})"


def _batch(cond):
    return f"batch_id IN (SELECT id FROM batches WHERE {cond})"


FULL_NAME = "first_name || ' ' || last_name"


def _fold(expr):
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _contains(expr, text):
    text = text.lower().replace("'", "''").replace("\\", "\\\\")
    return f"({_fold(expr)} LIKE '%{text}%' ESCAPE '\\')"


PEOPLE_MATCHING_TEXT_SQL = SELECTED_PEOPLE.format(
    cond=f"{_contains(FULL_NAME, 'Ou')} OR {_contains('primary_email', 'Ou')}"
)
PEOPLE_IN_COURSE_SQL = SELECTED_PEOPLE.format(cond=_enrolled(_batch("course_id = 1")))
PEOPLE_WITH_WAIVER_TEXT_SQL = SELECTED_PEOPLE.format(cond=_enrolled(_contains("fee_waiver", "scholarship")))
PEOPLE_WITHOUT_WAIVER_SQL = SELECTED_PEOPLE.format(cond=f"{_enrolled(NO_WAIVER)} OR {NEVER_ENROLLED}")
PEOPLE_WITH_CERT_SQL = SELECTED_PEOPLE.format(cond=_enrolled(join=f"SEMI JOIN {CERTIFIED}"))
PEOPLE_MISSING_CERT_SQL = SELECTED_PEOPLE.format(
    cond=f"{_enrolled(join=f'ANTI JOIN {CERTIFIED}')} OR {NEVER_ENROLLED}"
)
PEOPLE_IN_BATCH_TYPE_SQL = SELECTED_PEOPLE.format(cond=_enrolled(_batch("batch_type = 'Online'")))
PEOPLE_IN_COUNTRY_SQL = SELECTED_PEOPLE.format(cond=_contains("country", "niger"))
PEOPLE_STARTING_IN_RANGE_SQL = SELECTED_PEOPLE.format(
    cond=_enrolled(_batch("start_date BETWEEN '2024-01-01' AND '2024-06-30'"))
)
PEOPLE_MEETING_ALL_FILTERS_SQL = SELECTED_PEOPLE.format(
    cond=f"({_contains(FULL_NAME, 'a')} OR {_contains('primary_email', 'a')}) AND "
    + _enrolled(_contains("fee_waiver", "discount") + " AND " + _batch("batch_type = 'public' AND start_date >= '2022-01-01'"))
)
SCHOLARSHIP_WITH_CERT_SQL = SELECTED_PEOPLE.format(
    cond=_enrolled(_contains("fee_waiver", "scholarship"), f"SEMI JOIN {CERTIFIED}")
)
DISCOUNT_SQL = SELECTED_PEOPLE.format(cond=_enrolled(_contains("fee_waiver", "discount")))
NO_CERT_SQL = PEOPLE_MISSING_CERT_SQL
MULTI_COURSE_SQL = """
SELECT id, first_name, last_name, primary_email, city, country FROM people
WHERE id IN (
  SELECT e.person_id FROM enrollments e JOIN batches b ON b.id = e.batch_id
  GROUP BY e.person_id HAVING count(DISTINCT b.course_id) > 1)
"""
PEOPLE_NAMED_BY_MERGE_REQUESTS_SQL = """
SELECT * FROM people WHERE id IN (SELECT keep_id FROM merge_pairs UNION SELECT drop_id FROM merge_pairs)
"""
ACTIVITY_ROWS_SQL = """
WITH held AS (SELECT person_id, batch_id, certificate_id FROM certifications),
     course_of AS (SELECT batches.id AS batch_id, batch_type, start_date, courses.id AS course_id, name AS course_name
                   FROM batches JOIN courses ON course_id = courses.id),
     seats AS (SELECT id AS enrollment_id, person_id, batch_id, fee_waiver, batch_type, start_date, course_id, course_name,
                      certificate_id
               FROM enrollments LEFT JOIN course_of USING (batch_id) LEFT JOIN held USING (person_id, batch_id))
SELECT people.id AS person_id, first_name, last_name, primary_email, country, enrollment_id, fee_waiver, batch_id,
       batch_type, start_date, course_id, course_name, certificate_id
FROM people LEFT JOIN seats ON people.id = person_id
"""
