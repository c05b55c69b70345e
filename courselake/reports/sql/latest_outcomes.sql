-- Whether each student's latest attempt in each course passed; an undated attempt is the latest.
SELECT student_id, course_id,
    arg_max(score, (coalesce(attempt_date, DATE 'infinity'), assessment_id)) >= 70 AS passed
FROM silver_assessment
GROUP BY ALL
