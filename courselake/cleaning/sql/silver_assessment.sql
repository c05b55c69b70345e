SELECT assessment_id, student_id, course_id, score, attempt_date
FROM judged_assessment
WHERE is_first AND reason IS NULL
