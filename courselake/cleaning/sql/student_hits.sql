-- The rule hits of both student exports.
WITH hits AS (
    SELECT * FROM judged_students WHERE reason IS NOT NULL
    UNION ALL
    SELECT * REPLACE ('Whitespace in email' AS reason)
    FROM judged_students WHERE reason IS NULL AND email_flagged
    UNION ALL
    SELECT * REPLACE ('Invalid casing in name' AS reason, repaired_email AS email)
    FROM judged_students WHERE reason IS NULL AND name_flagged
)
SELECT export, 'students' AS table_name, row_no, reason,
    to_json(struct_pack(student_id, name, email, city, signup_date))::VARCHAR AS rejected_data
FROM hits
WHERE is_first
