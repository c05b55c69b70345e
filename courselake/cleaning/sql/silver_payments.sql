SELECT payment_id, student_id, course_id, amount, payment_date, method
FROM judged_payments
WHERE is_first AND reason IS NULL
