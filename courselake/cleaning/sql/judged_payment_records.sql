-- The raw payments followed by the records of all delivered files, typed and judged.
SELECT r.file_id, r.row_no, k.id AS payment_id, s.id AS student_id, c.id AS course_id,
    m.measure AS amount, d.day AS payment_date, t.normalized AS method, t.text AS written_method,
    1 = row_number() OVER (
        PARTITION BY k.id ORDER BY r.arrived_at NULLS FIRST, r.file_id, r.row_no) AS is_first,
    CASE
        WHEN k.id IS NULL THEN 'Non-numeric payment_id'
        WHEN s.id IS NULL OR c.id IS NULL THEN 'Non-numeric student_id/course_id'
        WHEN m.measure IS NULL THEN 'Non-numeric amount'
        WHEN m.measure NOT BETWEEN 50 AND 500 THEN 'Amount out of range [50,500]'
        WHEN (t.normalized IN ('Credit Card', 'Debit Card', 'Upi', 'Netbanking', 'Paypal', 'Cash',
                               'Bank Transfer')) IS NOT TRUE THEN 'Invalid method enum'
        WHEN s.id NOT IN (SELECT student_id FROM silver_students)
            OR c.id NOT IN (SELECT course_id FROM silver_courses)
            THEN 'Invalid FK student_id/course_id'
    END AS reason
FROM (SELECT * FROM raw_payments
      UNION ALL BY NAME SELECT * RENAME (record_no AS row_no) FROM file_records) r
LEFT JOIN number_readings k ON k.text = r.payment_id
LEFT JOIN number_readings s ON s.text = r.student_id
LEFT JOIN number_readings c ON c.text = r.course_id
LEFT JOIN number_readings m ON m.text = r.amount
LEFT JOIN date_readings d ON d.text = r.payment_date
LEFT JOIN text_readings t ON t.text = r.method
