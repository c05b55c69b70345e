WITH everything AS (
    SELECT 'students' AS table_name, student_id AS id, *
    FROM judged_students WHERE export = 'current'
    UNION ALL BY NAME SELECT 'courses' AS table_name, course_id AS id, * FROM judged_courses
    UNION ALL BY NAME
    SELECT 'enrollment' AS table_name, enrollment_id AS id, * FROM judged_enrollment
    UNION ALL BY NAME
    SELECT 'assessment' AS table_name, assessment_id AS id, * FROM judged_assessment
    UNION ALL BY NAME SELECT 'payments' AS table_name, payment_id AS id, * FROM judged_payments
), checked AS (
    SELECT table_name, reason AS dropped_for, table_name NOT IN ('students', 'courses') AS is_fact,
        list_distinct([
            CASE WHEN id IS NULL THEN 'Non-numeric ' || rtrim(table_name, 's') || '_id' END,
            CASE WHEN is_fact AND (student_id IS NULL OR course_id IS NULL)
                THEN 'Non-numeric student_id/course_id' END,
            CASE WHEN table_name = 'students'
                AND regexp_matches(city, '[^\s\v\x{85}\pZ]') IS NOT TRUE THEN 'Missing city' END,
            CASE WHEN table_name = 'courses' AND price IS NULL THEN 'Non-numeric price' END,
            CASE WHEN table_name = 'courses' AND (price BETWEEN 50 AND 500) IS NOT TRUE
                THEN 'Price out of range [50,500]' END,
            CASE WHEN table_name = 'enrollment'
                AND (status IN ('active', 'completed', 'dropped')) IS NOT TRUE
                THEN 'Invalid status enum' END,
            CASE WHEN table_name = 'assessment' AND score IS NULL THEN 'Non-numeric score' END,
            CASE WHEN table_name = 'assessment' AND (score BETWEEN 0 AND 100) IS NOT TRUE
                THEN 'Score out of range [0,100]' END,
            CASE WHEN table_name = 'payments' AND amount IS NULL THEN 'Non-numeric amount' END,
            CASE WHEN table_name = 'payments' AND (amount BETWEEN 50 AND 500) IS NOT TRUE
                THEN 'Amount out of range [50,500]' END,
            CASE WHEN table_name = 'payments' AND (method IN ('Credit Card', 'Debit Card', 'Upi',
                'Netbanking', 'Paypal', 'Cash', 'Bank Transfer')) IS NOT TRUE
                THEN 'Invalid method enum' END,
            CASE WHEN is_fact AND (student_id IN (SELECT student_id FROM silver_students)
                AND course_id IN (SELECT course_id FROM silver_courses)) IS NOT TRUE
                THEN 'Invalid FK student_id/course_id' END
        ]) AS faults
    FROM everything
    WHERE is_first
)
SELECT table_name, reason, count(*) AS breaking_rows,
    count(*) FILTER (WHERE reason = dropped_for) AS dropped_rows,
    count(*) FILTER (WHERE len(faults) = 1) AS recoverable_rows
FROM (SELECT *, unnest(faults) AS reason FROM checked)
GROUP BY ALL
