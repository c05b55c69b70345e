SELECT payment_id, student_id, course_id, amount, payment_date, method
FROM judged_payments
SEMI JOIN next_students USING (student_id)
SEMI JOIN silver_courses USING (course_id)
WHERE is_first AND reason LIKE 'Invalid FK%'
