SELECT file_id, file_name, md5(content) AS checksum,
    if(row_count IS NULL, 'failed', 'loaded') AS status, row_count
FROM payment_files LEFT JOIN accepted_files USING (file_id)
