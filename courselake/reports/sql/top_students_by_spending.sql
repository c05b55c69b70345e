SELECT student_id, name AS student_name, email, sum(amount)::DOUBLE AS total_spent,
    count(DISTINCT course_id) AS courses_purchased_count, max(payment_date) AS last_payment_date
FROM silver_students JOIN silver_payments USING (student_id)
GROUP BY ALL
