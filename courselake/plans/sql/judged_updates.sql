-- Each enrollment update once, typed, and whether it passes the rules of enrollments.
SELECT DISTINCT u.update_id, u.changed_at, k.id AS enrollment_id, s.id AS student_id,
    c.id AS course_id, d.day AS enroll_date, u.status,
    (k.id IS NOT NULL AND u.status IN ('active', 'completed', 'dropped')
        AND s.id IN (SELECT student_id FROM silver_students)
        AND c.id IN (SELECT course_id FROM silver_courses)) IS TRUE AS is_valid
FROM enrollment_updates u
LEFT JOIN number_readings k ON k.text = u.enrollment_id
LEFT JOIN number_readings s ON s.text = u.student_id
LEFT JOIN number_readings c ON c.text = u.course_id
LEFT JOIN date_readings d ON d.text = u.enroll_date
