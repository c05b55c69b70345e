SELECT enrollment_id, student_id, course_id, enroll_date, status
FROM judged_enrollment
WHERE is_first AND reason IS NULL
