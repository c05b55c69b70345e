SELECT student_id,
    nullif(lower(regexp_replace(
        COLUMNS('name|email|city'), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')), '')
FROM silver_students
