SELECT grouping(category, method, payment_month)::INTEGER AS grouping_level,
    category, method, payment_month, count(*) AS payment_count,
    count(DISTINCT student_id) AS paying_students, sum(amount)::DOUBLE AS total_revenue
FROM (SELECT *, date_trunc('month', payment_date)::DATE AS payment_month FROM silver_payments)
JOIN silver_courses USING (course_id)
GROUP BY CUBE (category, method, payment_month)
HAVING count(*) > 0
