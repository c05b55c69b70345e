-- The true counts that the sketches estimate.
WITH attempts AS (
    SELECT category, date_trunc('month', attempt_date)::DATE AS month, student_id
    FROM silver_assessment JOIN silver_courses USING (course_id)
)
SELECT m.category, m.month AS attempt_month, count(*) FILTER (WHERE a.month = m.month) AS attempts,
    count(DISTINCT student_id) FILTER (WHERE a.month = m.month) AS month_students,
    count(DISTINCT student_id) AS year_students
FROM (SELECT DISTINCT category, month FROM attempts) m
JOIN attempts a ON a.category IS NOT DISTINCT FROM m.category
    AND date_diff('month', a.month, m.month) BETWEEN 0 AND 11
GROUP BY m.category, m.month
