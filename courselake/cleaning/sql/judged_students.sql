-- Every row of both student exports, typed, with the rule that would drop it.
SELECT r.export, r.row_no, k.id AS student_id, n.text AS name, e.text AS email, c.text AS city,
    d.day AS signup_date, n.titled AS repaired_name, e.stripped AS repaired_email,
    (n.text = n.titled AND n.has_case) IS NOT TRUE AS name_flagged,
    (e.text = e.stripped) IS NOT TRUE AS email_flagged,
    r.row_no = min(r.row_no) OVER (PARTITION BY r.export, k.id) AS is_first,
    CASE
        WHEN k.id IS NULL THEN 'Non-numeric student_id'
        WHEN coalesce(c.stripped, '') = '' THEN 'Missing city'
    END AS reason
FROM (SELECT 'current' AS export, * FROM raw_students
      UNION ALL SELECT 'next', * FROM raw_students_next) r
LEFT JOIN number_readings k ON k.text = r.student_id
LEFT JOIN text_readings n ON n.text = r.name
LEFT JOIN text_readings e ON e.text = r.email
LEFT JOIN text_readings c ON c.text = r.city
LEFT JOIN date_readings d ON d.text = r.signup_date
