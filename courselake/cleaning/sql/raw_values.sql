-- Every field of the five raw tables as a row; a missing value has no text.
WITH fields AS (
    SELECT 'students' AS table_name, * FROM raw_students
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'courses', * FROM raw_courses
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'enrollment', * FROM raw_enrollment
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'assessment', * FROM raw_assessment
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'payments', * FROM raw_payments
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
)
SELECT * REPLACE (if(text IN (SELECT token FROM missing_tokens), NULL, text) AS text) FROM fields
