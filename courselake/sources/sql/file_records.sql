-- The records of the accepted files, with their fields as written.
SELECT file_id, arrived_at, record_no,
    fields[list_position(header, 'payment_id')] AS payment_id,
    fields[list_position(header, 'student_id')] AS student_id,
    fields[list_position(header, 'course_id')] AS course_id,
    fields[list_position(header, 'amount')] AS amount,
    fields[list_position(header, 'payment_date')] AS payment_date,
    fields[list_position(header, 'method')] AS method
FROM file_lines JOIN accepted_files USING (file_id) JOIN payment_files USING (file_id)
WHERE record_no > 0
