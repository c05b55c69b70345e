SELECT student_id, name AS student_name,
    count(*) AS active_courses_count, max(enroll_date) AS last_enroll_date
FROM silver_enrollment JOIN silver_students USING (student_id)
WHERE status = 'active'
GROUP BY ALL
