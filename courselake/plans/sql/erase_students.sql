WITH departed AS (
    SELECT student_id, true AS has_departed
    FROM judged_students
    GROUP BY student_id
    HAVING bool_and(export = 'current')
), stored AS (
    SELECT table_name, student_id, true AS is_row
    FROM judged_rows WHERE is_first AND reason IS NULL
    UNION ALL
    SELECT 'rejected_rows', (rejected_data ->> 'student_id')::BIGINT, true FROM audit_rejections
)
SELECT table_name, count(has_departed) AS deleted_rows,
    count(is_row) - count(has_departed) AS remaining_rows
FROM unnest(['students', 'enrollment', 'assessment', 'payments', 'rejected_rows']) AS t (table_name)
LEFT JOIN stored USING (table_name)
LEFT JOIN departed USING (student_id)
GROUP BY ALL
