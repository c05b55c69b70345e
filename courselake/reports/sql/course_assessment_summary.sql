SELECT course_id, course_name, sum(score)::DOUBLE / count(*) AS avg_score,
    count(*) AS total_attempts, max(attempt_date) AS last_attempt_date
FROM silver_assessment JOIN silver_courses USING (course_id)
GROUP BY ALL
