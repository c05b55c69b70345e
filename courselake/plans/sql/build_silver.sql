WITH hits AS (SELECT table_name, row_no, count(*) AS hits FROM audit_rejections GROUP BY ALL)
SELECT table_name, count(row_no) AS raw_rows,
    count(*) FILTER (WHERE NOT is_first) AS duplicate_rows,
    count(reason) FILTER (WHERE is_first) AS rejected_rows,
    count(*) FILTER (WHERE is_first AND reason IS NULL) AS clean_rows,
    count(hits) FILTER (WHERE reason IS NULL) AS repaired_rows,
    coalesce(sum(hits), 0)::BIGINT AS audit_rows
FROM unnest(['students', 'courses', 'enrollment', 'assessment', 'payments']) AS t (table_name)
LEFT JOIN judged_rows USING (table_name)
LEFT JOIN hits USING (table_name, row_no)
GROUP BY ALL
