SELECT student_id, name AS student_name, email, signup_date
FROM silver_students
WHERE student_id NOT IN (SELECT student_id FROM silver_payments)
