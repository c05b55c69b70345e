SELECT file_id, arg_min(fields, record_no) AS header, count(*) - 1 AS row_count
FROM file_lines
GROUP BY file_id
HAVING NOT bool_or(is_open) AND max(len(fields)) = 6 AND list_sort(arg_min(fields, record_no))
    = ['amount', 'course_id', 'method', 'payment_date', 'payment_id', 'student_id']
