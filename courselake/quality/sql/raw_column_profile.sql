SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS missing_count,
    count(*) FILTER (WHERE regexp_matches(text, '^[\s\v\x{85}\pZ]|[\s\v\x{85}\pZ]$'))
        AS padded_count,
    count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length
FROM raw_values
GROUP BY ALL
