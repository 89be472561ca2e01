"""Reference SQL for the learner jobs, over the store tables."""

COURSE_COMBINATIONS_SQL = """
WITH taken AS (SELECT DISTINCT e.person_id, c.id AS course, c.name
               FROM enrollments e JOIN batches b ON b.id = e.batch_id JOIN courses c ON c.id = b.course_id),
     sizes AS (SELECT course, count(*) AS people FROM taken GROUP BY course)
SELECT a.course, b.course, a.name, b.name, any_value(sa.people), any_value(sb.people), count(*),
       count(*) * (SELECT count(DISTINCT person_id) FROM taken) / (any_value(sa.people) * any_value(sb.people))
FROM taken a JOIN taken b ON a.person_id = b.person_id AND a.course < b.course
JOIN sizes sa ON sa.course = a.course JOIN sizes sb ON sb.course = b.course
GROUP BY ALL
"""
RETURNING_LEARNERS_SQL = """
WITH starts AS (SELECT id, date_trunc('month', try_cast(start_date AS DATE)) AS month FROM batches
                WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(start_date AS DATE) IS NOT NULL),
     seen AS (SELECT DISTINCT person_id, month FROM enrollments JOIN starts ON starts.id = batch_id),
     firsts AS (SELECT person_id, min(month) AS cohort FROM seen GROUP BY person_id),
     sizes AS (SELECT cohort, count(*) AS cohort_people FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m'), CAST(date_diff('month', cohort, month) AS INT), count(*), cohort_people,
       count(*) / cohort_people
FROM seen JOIN firsts USING (person_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_people
"""
