SELECT student_id, name AS student_name, email,
    sum(score)::DOUBLE / count(*) AS average_score, max(attempt_date) AS last_attempt_date
FROM silver_students JOIN silver_assessment USING (student_id)
GROUP BY ALL
