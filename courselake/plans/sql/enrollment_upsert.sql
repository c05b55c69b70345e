SELECT enrollment_id, student_id, course_id, enroll_date, status, update_id
FROM (SELECT * FROM silver_enrollment UNION ALL BY NAME SELECT * FROM judged_updates WHERE is_valid)
QUALIFY 1 = row_number() OVER (
    PARTITION BY enrollment_id ORDER BY changed_at DESC NULLS LAST, update_id DESC NULLS LAST)
