WITH e AS (
    SELECT student_id, count(*) AS n, count(*) FILTER (WHERE status = 'completed') AS completed,
        max(enroll_date) AS latest
    FROM silver_enrollment GROUP BY ALL
), a AS (
    SELECT student_id, count(*) AS n, sum(score)::DOUBLE AS points, max(attempt_date) AS latest
    FROM silver_assessment GROUP BY ALL
)
SELECT student_id, coalesce(e.n, 0) AS enrollments, coalesce(completed, 0) AS completed,
    coalesce(a.n, 0) AS attempts, points / a.n AS average_score,
    coalesce(total_spent, 0) AS total_spent,
    greatest(e.latest, a.latest, last_payment_date) AS last_activity_date
FROM silver_students
LEFT JOIN e USING (student_id)
LEFT JOIN a USING (student_id)
LEFT JOIN total_spending_per_student USING (student_id)
