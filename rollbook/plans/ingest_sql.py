"""Reference SQL for ingest stages that plain SQL can state.

Valid rows have a course and a primary email after cleaning; rows apply in
order of (received_at, upload_id, line_no).
"""

from rollbook.plans.cleaning_sql import strip
from rollbook.schema import PERSON_FIELDS

VALID_ROWS = f"""
  SELECT received_at, upload_id, line_no, {strip('course')} AS course, {strip('primary_email')} AS email,
         {", ".join(f"{strip(c)} AS {c}" for c in PERSON_FIELDS)}
  FROM feed_rows
"""

NEW_COURSE_IDS_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_ROWS}) WHERE course IS NOT NULL AND email IS NOT NULL),
firsts AS (
  SELECT course AS name, received_at, upload_id, line_no,
         row_number() OVER (PARTITION BY course ORDER BY received_at, upload_id, line_no) AS rn
  FROM v),
new AS (SELECT * FROM firsts WHERE rn = 1 AND name NOT IN (SELECT name FROM courses))
SELECT name,
       (SELECT coalesce(max(id), 0) FROM courses) + row_number() OVER (ORDER BY received_at, upload_id, line_no) AS id,
       upload_id AS first_upload_id, line_no AS first_line_no
FROM new
"""

COURSES_AFTER_UPSERT_SQL = f"""
SELECT id, name, description FROM courses
UNION ALL
SELECT id, name, CAST(NULL AS VARCHAR) FROM ({NEW_COURSE_IDS_SQL})
"""

_LATEST = ", ".join(
    f"arg_max({c}, (received_at, upload_id, line_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in PERSON_FIELDS
)
PEOPLE_AFTER_UPSERT_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_ROWS}) WHERE course IS NOT NULL AND email IS NOT NULL),
per_email AS (
  SELECT email, min((received_at, upload_id, line_no)) AS first, {_LATEST}
  FROM v GROUP BY email),
stored AS (SELECT primary_email AS email, min(id) AS id FROM people WHERE primary_email IS NOT NULL GROUP BY 1),
new AS (
  SELECT p.*, (SELECT coalesce(max(id), 0) FROM people) + row_number() OVER (ORDER BY p.first) AS id
  FROM per_email p WHERE p.email NOT IN (SELECT email FROM stored))
SELECT o.id, coalesce(u.first_name, o.first_name) AS first_name, coalesce(u.last_name, o.last_name) AS last_name,
       o.primary_email, coalesce(u.primary_phone, o.primary_phone) AS primary_phone,
       coalesce(u.city, o.city) AS city, coalesce(u.country, o.country) AS country,
       coalesce(u.social_media, o.social_media) AS social_media, coalesce(u.notes, o.notes) AS notes,
       coalesce(u.organization, o.organization) AS organization
FROM people o
LEFT JOIN (SELECT s.id, p.* EXCLUDE (email) FROM stored s JOIN per_email p ON p.email = s.email) u ON u.id = o.id
UNION ALL
SELECT id, first_name, last_name, email, primary_phone, city, country, social_media, notes, organization FROM new
"""
