SELECT table_name, row_no, column_name, day::VARCHAR AS date_text
FROM raw_values LEFT JOIN date_readings USING (text)
WHERE column_name ILIKE '%date%'
