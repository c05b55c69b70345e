SELECT table_name, column_name, id AS key_value, count(*) AS estimated_rows
FROM raw_values JOIN number_readings USING (text)
WHERE table_name NOT IN ('students', 'courses') AND column_name IN ('student_id', 'course_id')
    AND id IS NOT NULL
GROUP BY table_name, column_name, id
QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY table_name, column_name)
