SELECT student_id,
    if(student_id IN (SELECT student_id FROM silver_students), 'changed', 'added') AS change,
    * EXCLUDE (student_id)
FROM (SELECT * FROM next_students EXCEPT SELECT * FROM silver_students)
UNION ALL
SELECT student_id, 'removed', * EXCLUDE (student_id)
FROM silver_students ANTI JOIN next_students USING (student_id)
