WITH due AS (
    SELECT student_id, course_id, sum(price) AS due
    FROM silver_enrollment JOIN silver_courses USING (course_id)
    WHERE status <> 'dropped' GROUP BY ALL
), paid AS (SELECT student_id, course_id, sum(amount) AS paid FROM silver_payments GROUP BY ALL)
SELECT student_id, course_id, coalesce(due, 0)::DECIMAL(28, 2) AS amount_due,
    coalesce(paid, 0)::DECIMAL(28, 2) AS amount_paid,
    (amount_due - amount_paid)::DECIMAL(28, 2) AS balance
FROM due FULL JOIN paid USING (student_id, course_id)
WHERE balance <> 0
