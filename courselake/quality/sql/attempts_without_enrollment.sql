SELECT assessment_id, student_id, course_id, attempt_date,
    if(count(enrollment_id) = 0, 'no_enrollment', 'before_enrollment') AS problem
FROM silver_assessment LEFT JOIN silver_enrollment USING (student_id, course_id)
GROUP BY assessment_id, student_id, course_id, attempt_date
HAVING count(enrollment_id) = count(*) FILTER (WHERE attempt_date < enroll_date)
