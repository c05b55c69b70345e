-- Every raw enrollment, typed, with the rule that would drop it.
SELECT r.row_no, k.id AS enrollment_id, s.id AS student_id, c.id AS course_id,
    d.day AS enroll_date, t.text AS status,
    r.row_no = min(r.row_no) OVER (PARTITION BY k.id) AS is_first,
    CASE
        WHEN k.id IS NULL THEN 'Non-numeric enrollment_id'
        WHEN s.id IS NULL OR c.id IS NULL THEN 'Non-numeric student_id/course_id'
        WHEN (t.text IN ('active', 'completed', 'dropped')) IS NOT TRUE THEN 'Invalid status enum'
        WHEN s.id NOT IN (SELECT student_id FROM silver_students)
            OR c.id NOT IN (SELECT course_id FROM silver_courses)
            THEN 'Invalid FK student_id/course_id'
    END AS reason
FROM raw_enrollment r
LEFT JOIN number_readings k ON k.text = r.enrollment_id
LEFT JOIN number_readings s ON s.text = r.student_id
LEFT JOIN number_readings c ON c.text = r.course_id
LEFT JOIN date_readings d ON d.text = r.enroll_date
LEFT JOIN text_readings t ON t.text = r.status
