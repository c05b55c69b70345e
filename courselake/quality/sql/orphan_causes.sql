WITH facts AS (
    SELECT 'enrollment' AS table_name, * FROM judged_enrollment
    UNION ALL BY NAME SELECT 'assessment' AS table_name, * FROM judged_assessment
    UNION ALL BY NAME SELECT 'payments' AS table_name, * FROM judged_payments
)
SELECT table_name,
    if(s.row_no IS NULL, 'unknown', coalesce(s.reason, 'present')) AS student_cause,
    if(c.row_no IS NULL, 'unknown', coalesce(c.reason, 'present')) AS course_cause,
    count(*) AS orphan_rows
FROM facts f
LEFT JOIN judged_students s ON s.student_id = f.student_id AND s.is_first AND s.export = 'current'
LEFT JOIN judged_courses c ON c.course_id = f.course_id AND c.is_first
WHERE f.is_first AND f.reason LIKE 'Invalid FK%'
GROUP BY ALL
