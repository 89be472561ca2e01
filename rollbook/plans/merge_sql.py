"""Reference SQL for merge request checks and the side-by-side preview."""

MERGE_STATUS_SQL = """
WITH base AS (
  SELECT m.request_id, m.keep_id, m.drop_id,
         CASE WHEN m.keep_id IS NULL OR m.keep_id = 0 OR m.keep_id = m.drop_id THEN 'invalid'
              WHEN m.keep_id NOT IN (SELECT id FROM people) OR m.drop_id NOT IN (SELECT id FROM people) THEN 'missing'
         END AS status
  FROM merge_pairs m),
live AS (SELECT * FROM base WHERE status IS NULL),
uses AS (SELECT keep_id AS pid FROM live UNION ALL SELECT drop_id FROM live),
shared AS (SELECT pid FROM uses GROUP BY pid HAVING count(*) > 1),
conflict AS (
  SELECT DISTINCT l.request_id FROM live l
  JOIN enrollments k ON k.person_id = l.keep_id JOIN enrollments d ON d.person_id = l.drop_id AND d.batch_id = k.batch_id
  UNION
  SELECT DISTINCT l.request_id FROM live l
  JOIN certifications k ON k.person_id = l.keep_id JOIN certifications d ON d.person_id = l.drop_id AND d.batch_id = k.batch_id)
SELECT b.request_id, b.keep_id, b.drop_id,
       coalesce(b.status,
                CASE WHEN b.keep_id IN (SELECT pid FROM shared) OR b.drop_id IN (SELECT pid FROM shared) THEN 'overlap' END,
                CASE WHEN b.request_id IN (SELECT request_id FROM conflict) THEN 'conflict' END,
                'ok') AS status
FROM base b
"""

MERGE_PREVIEW_SQL = """
WITH sides AS (
  SELECT request_id, 'keep' AS side, keep_id AS person_id FROM merge_pairs
  UNION ALL SELECT request_id, 'drop', drop_id FROM merge_pairs),
both_exist AS (
  SELECT request_id FROM sides WHERE person_id IN (SELECT id FROM people) GROUP BY request_id HAVING count(*) = 2)
SELECT s.request_id, s.side, s.person_id, p.first_name, p.last_name, p.primary_email, p.country,
       (SELECT count(*) FROM enrollments e WHERE e.person_id = s.person_id) AS enrollment_count,
       (SELECT count(*) FROM people_emails x WHERE x.person_id = s.person_id) AS email_count
FROM sides s JOIN people p ON p.id = s.person_id
WHERE s.request_id IN (SELECT request_id FROM both_exist)
"""
