SELECT course_name, category, sum(amount)::DOUBLE AS total_revenue,
    date_trunc('month', payment_date)::DATE AS payment_month
FROM judged_payment_records JOIN silver_courses USING (course_id)
WHERE is_first AND reason IS NULL
GROUP BY ALL
