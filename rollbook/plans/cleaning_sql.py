"""Reference SQL for the feed cleaning jobs.

White space is the set str.isspace() accepts; ``{ws}`` is replaced by a
character class of it.
"""

from rollbook.functions.text import BULK_NULL_TOKENS, WHITESPACE
from rollbook.schema import TEMPLATE_COLUMNS

_WS = "".join(WHITESPACE)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in BULK_NULL_TOKENS)


def strip(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '')"


def bulk(expr: str) -> str:
    return f"(CASE WHEN {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END)"


TRIMMED_FEED_SQL = "SELECT upload_id, line_no, {} FROM feed_rows".format(
    ", ".join(f"{strip(c)} AS {c}" for c in TEMPLATE_COLUMNS)
)
ATTENDED_FLAG_SQL = f"""
SELECT upload_id, line_no,
       CAST(CASE WHEN lower({strip('attended')}) IN ('yes', '1', 'true') THEN 1 ELSE 0 END AS INT) AS attended
FROM feed_rows
"""
RESOLVED_BATCH_TYPE_SQL = f"""
SELECT upload_id, line_no, coalesce({strip('batch_type')}, form_batch_type, 'public') AS batch_type FROM feed_rows
"""
CERTIFICATE_IDS_SQL = f"""
SELECT upload_id, line_no, nullif({strip('certificate_id')}, '-') AS upload_cert,
       {strip(bulk('certificate_id'))} AS bulk_cert
FROM feed_rows
"""
VALID_ROWS_SQL = f"""
SELECT upload_id, line_no,
       {strip('course')} IS NOT NULL AND {strip('primary_email')} IS NOT NULL AS valid_upload,
       {strip(bulk('course'))} IS NOT NULL AND {strip(bulk('primary_email'))} IS NOT NULL AS valid_bulk
FROM feed_rows
"""
REJECTED_ROWS_SQL = f"""
SELECT upload_id, line_no, source_name,
  CASE WHEN {strip('course')} IS NULL AND {strip('primary_email')} IS NULL THEN 'missing_course_and_email'
       WHEN {strip('course')} IS NULL THEN 'missing_course' ELSE 'missing_email' END AS reason,
  course, primary_email
FROM feed_rows WHERE {strip('course')} IS NULL OR {strip('primary_email')} IS NULL
"""
EMPTY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT upload_id, '{c}' AS column_name FROM feed_rows GROUP BY upload_id HAVING count({bulk(c)}) = 0"
    for c in TEMPLATE_COLUMNS
)
BULK_COUNTS_SQL = f"""
SELECT count(*) AS rows_processed, count({strip(bulk('certificate_id'))}) AS certs_imported
FROM feed_rows WHERE {strip(bulk('course'))} IS NOT NULL AND {strip(bulk('primary_email'))} IS NOT NULL
"""

_VALID_COURSE_EMAIL = f"""
SELECT {strip('course')} AS course, {strip('primary_email')} AS email FROM feed_rows
WHERE {strip('course')} IS NOT NULL AND {strip('primary_email')} IS NOT NULL
"""
DISTINCT_PARTICIPANTS_SQL = f"""
SELECT course, CAST(count(DISTINCT email) AS DOUBLE) AS participants_est FROM ({_VALID_COURSE_EMAIL}) GROUP BY course
"""
TOP_COURSES_SQL = f"""
SELECT course, CAST(count(*) AS DOUBLE) AS rows_est FROM ({_VALID_COURSE_EMAIL})
GROUP BY course ORDER BY rows_est DESC, course LIMIT 10
"""
