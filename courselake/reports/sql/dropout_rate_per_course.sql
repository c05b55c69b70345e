WITH counts AS (
    SELECT course_name, count(*) FILTER (WHERE status = 'dropped') AS dropped, count(*) AS n,
        max(enroll_date) AS last_enroll_date
    FROM silver_enrollment JOIN silver_courses USING (course_id)
    GROUP BY ALL
)
SELECT course_name, dropped AS dropped_students, n AS total_enrolled_students,
    (20000 * dropped + n) // (2 * n) / 100 AS dropout_rate_percentage, last_enroll_date
FROM counts
