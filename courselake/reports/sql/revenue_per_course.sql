SELECT course_name, category, sum(amount)::DOUBLE AS total_revenue,
    date_trunc('month', payment_date)::DATE AS payment_month
FROM silver_payments JOIN silver_courses USING (course_id)
GROUP BY ALL
