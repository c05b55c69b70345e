-- Every delivered text that is no missing-value token, stripped and title-cased.
WITH texts AS (
    SELECT unnest([name, email, city]) AS text FROM raw_students
    UNION SELECT unnest([name, email, city]) FROM raw_students_next
    UNION SELECT unnest([course_name, category, instructor]) FROM raw_courses
    UNION SELECT status FROM raw_enrollment
    UNION SELECT method FROM raw_payments
    UNION SELECT method FROM file_records
)
SELECT text,
    regexp_replace(text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS stripped,
    array_to_string(list_transform(
        regexp_extract_all(text, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS titled,
    regexp_replace(titled, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS normalized,
    regexp_matches(text, '[\p{Lu}\p{Ll}\p{Lt}]') AS has_case
FROM texts
WHERE text NOT IN (SELECT token FROM missing_tokens)
