-- Measures go into the JSON as text and then lose their quotes, which keeps both decimal places.
WITH course_hits AS (
    SELECT * REPLACE (if(reason LIKE 'Price out%', lower(category), category) AS category)
    FROM judged_courses WHERE reason IS NOT NULL
    UNION ALL
    SELECT * REPLACE ('Invalid casing in category' AS reason)
    FROM judged_courses WHERE category_flagged AND course_id IS NOT NULL AND price IS NOT NULL
), hits AS (
    SELECT 'courses' AS table_name, row_no, reason, is_first, to_json(struct_pack(
        course_id, course_name, category, price := price::VARCHAR, instructor)) AS data
    FROM course_hits
    UNION ALL
    SELECT 'enrollment', row_no, reason, is_first, to_json(struct_pack(
        enrollment_id, student_id, course_id, enroll_date, status))
    FROM judged_enrollment
    UNION ALL
    SELECT 'assessment', row_no, reason, is_first, to_json(struct_pack(
        assessment_id, student_id, course_id, score := score::VARCHAR, attempt_date))
    FROM judged_assessment
    UNION ALL
    SELECT 'payments', row_no, reason, is_first, to_json(struct_pack(
        payment_id, student_id, course_id, amount := amount::VARCHAR, payment_date,
        method := if(reason LIKE 'Invalid%', method, written_method)))
    FROM judged_payments
)
SELECT table_name, row_no, reason,
    regexp_replace(data::VARCHAR, ',"(price|score|amount)":"([^"]*)"', ',"\1":\2') AS rejected_data
FROM hits
WHERE is_first AND reason IS NOT NULL
UNION ALL
SELECT table_name, row_no, reason, rejected_data FROM student_hits WHERE export = 'current'
