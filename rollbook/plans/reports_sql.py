"""Reference SQL for the report jobs, over the store tables."""

BATCHES_WITH_COURSE_SQL = """
SELECT b.*, c.name AS course_name FROM batches b JOIN courses c ON c.id = b.course_id
"""
REPORT_LABELS_SQL = """
WITH dates AS (SELECT id AS batch_id, batch_type, start_date, end_date,
                      coalesce(nullif(start_date, ''), '?') AS s, coalesce(nullif(end_date, ''), '?') AS t FROM batches),
     names AS (SELECT id AS person_id, first_name, last_name FROM people),
     r AS (SELECT * FROM enrollments JOIN dates USING (batch_id) JOIN names USING (person_id)
           LEFT JOIN (SELECT person_id, batch_id, certificate_id FROM certifications) USING (person_id, batch_id))
SELECT id,
  coalesce(first_name, 'None') || ' ' || coalesce(last_name, 'None') AS full_name,
  CASE WHEN end_date IS NOT NULL AND end_date <> '' AND end_date IS DISTINCT FROM start_date
       THEN s || ' → ' || end_date ELSE s END AS history_span,
  s || ' → ' || t AS batch_span,
  CASE WHEN attended = 1 THEN 'Yes' ELSE 'No' END AS attended_label,
  CASE WHEN fee_waiver IS NULL OR fee_waiver = '' THEN '—' ELSE fee_waiver END AS waiver_label,
  CASE WHEN certificate_id IS NULL OR certificate_id = '' THEN '—' ELSE certificate_id END AS cert_label,
  upper(substr(batch_type, 1, 1)) || lower(substr(batch_type, 2)) AS type_label
FROM r
"""
COURSE_LIST_SQL = "SELECT id, name FROM courses"
EMAILS_PRIMARY_FIRST_SQL = """
SELECT person_id, CAST(row_number() OVER (PARTITION BY person_id ORDER BY is_primary DESC, id) AS INT) AS position,
       id, email, is_primary
FROM people_emails
"""
ENROLLMENTS_PER_PERSON_SQL = """
SELECT p.id AS person_id, (SELECT count(*) FROM enrollments e WHERE e.person_id = p.id) AS enrollment_count
FROM people p
"""
HEADLINE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM people) AS people,
       (SELECT count(*) FROM courses) AS courses,
       (SELECT count(*) FROM batches) AS batches,
       (SELECT count(*) FROM enrollments) AS enrollments,
       (SELECT count(*) FROM enrollments WHERE fee_waiver IS NOT NULL AND fee_waiver <> '') AS scholarships,
       (SELECT count(*) FROM certifications WHERE certificate_id IS NOT NULL AND certificate_id <> '') AS certs
"""
TABLE_ROW_COUNTS_SQL = """
SELECT 'people' AS table_name, count(*) AS row_count FROM people
UNION ALL SELECT 'people_emails', count(*) FROM people_emails
UNION ALL SELECT 'courses', count(*) FROM courses
UNION ALL SELECT 'batches', count(*) FROM batches
UNION ALL SELECT 'enrollments', count(*) FROM enrollments
UNION ALL SELECT 'certifications', count(*) FROM certifications
"""
COUNTRY_TOTALS_SQL = """
SELECT p.country, count(*) AS total FROM enrollments e JOIN people p ON p.id = e.person_id
WHERE p.country IS NOT NULL AND p.country <> '' GROUP BY p.country
"""
COUNTRY_BANDS_SQL = """
WITH t AS ({totals})
SELECT m.country_name AS country, coalesce(t.total, 0) AS total,
       CAST((coalesce(t.total,0) >= 1)::INT + (coalesce(t.total,0) >= 5)::INT + (coalesce(t.total,0) >= 15)::INT
          + (coalesce(t.total,0) >= 40)::INT + (coalesce(t.total,0) >= 100)::INT + (coalesce(t.total,0) >= 250)::INT AS INT) AS band
FROM map_countries m LEFT JOIN t ON t.country = m.country_name
""".format(totals=COUNTRY_TOTALS_SQL)
COUNTRY_COVERAGE_SQL = """
WITH t AS ({totals}) SELECT count(*) AS countries, coalesce(sum(total), 0) AS enrollments FROM t
""".format(totals=COUNTRY_TOTALS_SQL)
COURSE_BATCH_AND_ENROLLMENT_COUNTS_SQL = """
SELECT c.id, c.name, c.description,
       (SELECT count(DISTINCT b.id) FROM batches b WHERE b.course_id = c.id) AS batch_count,
       (SELECT count(DISTINCT e.id) FROM enrollments e JOIN batches b ON b.id = e.batch_id
         WHERE b.course_id = c.id) AS enrollment_count
FROM courses c
"""
BATCH_ENROLLMENT_COUNTS_SQL = """
SELECT b.*, (SELECT count(*) FROM enrollments e WHERE e.batch_id = b.id) AS enrollment_count FROM batches b
"""
