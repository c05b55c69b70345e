SELECT payment_id, student_id, course_id, amount, payment_date, method, file_id
FROM judged_payment_records
WHERE is_first AND reason IS NULL AND file_id IS NOT NULL
