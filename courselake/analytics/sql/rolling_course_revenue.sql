SELECT course_id, d.payment_date,
    (sum(amount) FILTER (WHERE p.payment_date = d.payment_date))::DOUBLE AS day_revenue,
    (sum(amount) FILTER (WHERE d.payment_date - p.payment_date < 30))::DOUBLE AS revenue_30d,
    sum(amount)::DOUBLE AS running_revenue
FROM (SELECT DISTINCT course_id, payment_date FROM silver_payments) d
JOIN silver_payments p USING (course_id)
WHERE p.payment_date <= d.payment_date
GROUP BY course_id, d.payment_date
