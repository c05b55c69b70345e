SELECT student_id, name AS student_name,
    count(*) AS courses_not_attempted_count, max(enroll_date) AS last_enroll_date
FROM silver_enrollment
ANTI JOIN silver_assessment USING (student_id, course_id)
JOIN silver_students USING (student_id)
GROUP BY ALL
