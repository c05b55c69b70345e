-- Every text that is delivered in a numeric column, with its value as an id and as a measure.
-- The decimal point is moved within the digits, so nothing passes through floating point.
WITH texts AS (
    SELECT student_id AS text FROM raw_students
    UNION SELECT student_id FROM raw_students_next
    UNION SELECT unnest([course_id, price]) FROM raw_courses
    UNION SELECT unnest([enrollment_id, student_id, course_id]) FROM raw_enrollment
    UNION SELECT unnest([enrollment_id, student_id, course_id]) FROM enrollment_updates
    UNION SELECT unnest([assessment_id, student_id, course_id, score]) FROM raw_assessment
    UNION SELECT unnest([payment_id, student_id, course_id, amount]) FROM raw_payments
    UNION SELECT unnest([payment_id, student_id, course_id, amount]) FROM file_records
), parts AS (
    SELECT text, unnest(regexp_extract(
        text, '^[\s\v]*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?[\s\v]*$',
        ['sign', 'whole', 'fraction', 'exponent']))
    FROM texts
), shifted AS (
    SELECT text, sign, ltrim(whole || fraction, '0') AS digits,
        CASE WHEN digits = '' THEN 0 ELSE least(30, greatest(-5,
            length(digits) - length(fraction) + coalesce(nullif(exponent, '')::DOUBLE, 0)))
        END::INTEGER AS point
    FROM parts
    WHERE whole || fraction <> ''
), aligned AS (
    SELECT text, sign,
        '0' || rpad(digits, greatest(point, 0), '0') AS before_point,
        repeat('0', greatest(-point, 0)) || substr(digits, greatest(point, 0) + 1) AS after_point
    FROM shifted
)
SELECT text,
    CASE WHEN trim(after_point, '0') = '' THEN TRY_CAST(sign || before_point AS BIGINT) END AS id,
    TRY_CAST(sign || before_point || '.' || rpad(after_point, 3, '0') AS DECIMAL(18, 2)) AS measure
FROM aligned
