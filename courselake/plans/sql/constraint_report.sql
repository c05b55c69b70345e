WITH fields AS (
    SELECT *, column_name = rtrim(table_name, 's') || '_id' AS is_key
    FROM raw_values LEFT JOIN number_readings USING (text) LEFT JOIN date_readings USING (text)
)
SELECT table_name, column_name, 'not_null' AS check_name, count(*) - count(id) AS violations
FROM fields WHERE is_key GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'unique', count(id) - count(DISTINCT id)
FROM fields WHERE is_key GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'type', count(text) - CASE
    WHEN ends_with(column_name, '_id') THEN count(id)
    WHEN ends_with(column_name, '_date') THEN count(day)
    ELSE count(measure) END
FROM fields WHERE regexp_matches(column_name, '_id|_date|price|score|amount') GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'foreign_key', count(id) - count(known)
FROM fields
LEFT JOIN (SELECT DISTINCT column_name, id, true AS known FROM fields WHERE is_key)
    USING (column_name, id)
WHERE ends_with(column_name, '_id') AND NOT is_key GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'length', count(*) FILTER (WHERE length(text) > 100)
FROM fields WHERE column_name IN ('name', 'course_name', 'instructor') GROUP BY ALL
