SELECT course_id, course_name, sum(amount)::DOUBLE AS total_revenue, count(*) AS total_payments,
    min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
FROM silver_payments JOIN silver_courses USING (course_id)
GROUP BY ALL
