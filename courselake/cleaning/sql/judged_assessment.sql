-- Every raw attempt, typed, with the rule that would drop it.
SELECT r.row_no, k.id AS assessment_id, s.id AS student_id, c.id AS course_id,
    m.measure AS score, d.day AS attempt_date,
    r.row_no = min(r.row_no) OVER (PARTITION BY k.id) AS is_first,
    CASE
        WHEN k.id IS NULL THEN 'Non-numeric assessment_id'
        WHEN s.id IS NULL OR c.id IS NULL THEN 'Non-numeric student_id/course_id'
        WHEN m.measure IS NULL THEN 'Non-numeric score'
        WHEN m.measure NOT BETWEEN 0 AND 100 THEN 'Score out of range [0,100]'
        WHEN s.id NOT IN (SELECT student_id FROM silver_students)
            OR c.id NOT IN (SELECT course_id FROM silver_courses)
            THEN 'Invalid FK student_id/course_id'
    END AS reason
FROM raw_assessment r
LEFT JOIN number_readings k ON k.text = r.assessment_id
LEFT JOIN number_readings s ON s.text = r.student_id
LEFT JOIN number_readings c ON c.text = r.course_id
LEFT JOIN number_readings m ON m.text = r.score
LEFT JOIN date_readings d ON d.text = r.attempt_date
