WITH counts AS (
    SELECT count(DISTINCT student_id) AS enrolled,
        count(DISTINCT student_id) FILTER (
            WHERE student_id IN (SELECT student_id FROM silver_assessment)) AS engaged
    FROM silver_enrollment
)
SELECT enrolled AS total_enrolled_students, engaged AS students_attempted_assessment,
    (20000 * engaged + enrolled) // nullif(2 * enrolled, 0) / 100 AS percentage_engaged
FROM counts
