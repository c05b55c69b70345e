SELECT course_name, count(*) FILTER (WHERE NOT passed) AS failing_students,
    count(*) FILTER (WHERE passed) AS passing_students,
    (20000 * passing_students + count(*)) // (2 * count(*)) / 100 AS pass_rate_percentage
FROM latest_outcomes JOIN silver_courses USING (course_id)
GROUP BY course_name
