SELECT city, category, count(DISTINCT student_id) AS paying_students,
    sum(amount)::DOUBLE AS total_revenue
FROM silver_payments JOIN silver_students USING (student_id) JOIN silver_courses USING (course_id)
GROUP BY ALL
