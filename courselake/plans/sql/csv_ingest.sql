SELECT file_id, record_no,
    if(payment_id IN (SELECT token FROM missing_tokens), NULL, payment_id) AS payment_id,
    if(student_id IN (SELECT token FROM missing_tokens), NULL, student_id) AS student_id,
    if(course_id IN (SELECT token FROM missing_tokens), NULL, course_id) AS course_id,
    if(amount IN (SELECT token FROM missing_tokens), NULL, amount) AS amount,
    day::VARCHAR AS payment_date,
    if(method IN (SELECT token FROM missing_tokens), NULL, method) AS method
FROM file_records LEFT JOIN date_readings ON text = payment_date
