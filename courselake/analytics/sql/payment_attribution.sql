SELECT payment_id, arg_max(enrollment_id, (enroll_date, enrollment_id)) AS enrollment_id,
    min(payment_date - enroll_date)::INTEGER AS days_after
FROM silver_payments p
LEFT JOIN silver_enrollment e
    ON e.student_id = p.student_id AND e.course_id = p.course_id AND enroll_date <= payment_date
GROUP BY payment_id
