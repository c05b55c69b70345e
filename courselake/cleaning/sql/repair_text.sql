SELECT 'email' AS column_name, row_no, repaired_email AS repaired, email_flagged AS flagged
FROM judged_students WHERE export = 'current'
UNION ALL
SELECT 'name', row_no, repaired_name, name_flagged FROM judged_students WHERE export = 'current'
UNION ALL
SELECT 'category', row_no, lower(category), category_flagged FROM judged_courses
