-- Every text that is delivered in a date column, with the day that it names.
WITH texts AS (
    SELECT signup_date AS text FROM raw_students
    UNION SELECT signup_date FROM raw_students_next
    UNION SELECT enroll_date FROM raw_enrollment
    UNION SELECT enroll_date FROM enrollment_updates
    UNION SELECT attempt_date FROM raw_assessment
    UNION SELECT payment_date FROM raw_payments
    UNION SELECT payment_date FROM file_records
), stripped AS (
    SELECT text, regexp_replace(text, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare FROM texts
)
SELECT text,
    CASE
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(bare[:10], '%Y-%m-%d')
        WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') THEN try_strptime(bare, '%m/%d/%Y')
    END::DATE AS day
FROM stripped
WHERE NOT contains(bare, '0000')
