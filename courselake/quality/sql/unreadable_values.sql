SELECT table_name, column_name,
    regexp_replace(regexp_replace(text, '\pL+', 'a', 'g'), '\d+', '9', 'g') AS shape,
    count(*) AS row_count, min(text) AS example
FROM raw_values LEFT JOIN number_readings USING (text) LEFT JOIN date_readings USING (text)
WHERE text IS NOT NULL AND CASE
    WHEN ends_with(column_name, '_id') THEN id IS NULL
    WHEN ends_with(column_name, '_date') THEN day IS NULL
    WHEN column_name IN ('price', 'score', 'amount') THEN measure IS NULL END
GROUP BY ALL
