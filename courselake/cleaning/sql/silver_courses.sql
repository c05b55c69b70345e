SELECT course_id, course_name, lower(category) AS category, price, instructor
FROM judged_courses
WHERE is_first AND reason IS NULL
