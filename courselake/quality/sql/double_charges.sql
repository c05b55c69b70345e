SELECT payment_id, lag(payment_id) OVER charge AS previous_payment_id, student_id, course_id,
    amount, (payment_date - lag(payment_date) OVER charge)::INTEGER AS days_apart
FROM silver_payments
WHERE payment_date IS NOT NULL
WINDOW charge AS (PARTITION BY student_id, course_id, amount ORDER BY payment_date, payment_id)
QUALIFY days_apart <= 2
