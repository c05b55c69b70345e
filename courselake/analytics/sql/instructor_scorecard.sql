WITH facts AS (
    SELECT course_id, student_id AS enrolled, status FROM silver_enrollment
    UNION ALL BY NAME SELECT course_id, amount FROM silver_payments
    UNION ALL BY NAME SELECT course_id, passed FROM latest_outcomes
)
SELECT instructor, count(DISTINCT course_id) AS courses, count(DISTINCT enrolled) AS students,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
    (20000 * count(*) FILTER (WHERE status = 'dropped') + count(status))
        // nullif(2 * count(status), 0) / 100 AS dropout_rate_percentage,
    (20000 * count(*) FILTER (WHERE passed) + count(passed))
        // nullif(2 * count(passed), 0) / 100 AS pass_rate_percentage
FROM silver_courses LEFT JOIN facts USING (course_id)
GROUP BY instructor
