-- The verdict on every row of the five raw tables.
SELECT 'students' AS table_name, row_no, student_id, is_first, reason
FROM judged_students WHERE export = 'current'
UNION ALL SELECT 'courses', row_no, NULL, is_first, reason FROM judged_courses
UNION ALL SELECT 'enrollment', row_no, student_id, is_first, reason FROM judged_enrollment
UNION ALL SELECT 'assessment', row_no, student_id, is_first, reason FROM judged_assessment
UNION ALL SELECT 'payments', row_no, student_id, is_first, reason FROM judged_payments
