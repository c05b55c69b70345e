SELECT enrollment_id, student_id, course_id, enroll_date, status
FROM judged_enrollment
SEMI JOIN next_students USING (student_id)
SEMI JOIN silver_courses USING (course_id)
WHERE is_first AND (reason IS NULL OR reason LIKE 'Invalid FK%')
