SELECT student_id, repaired_name AS name, repaired_email AS email, city, signup_date
FROM judged_students
WHERE export = 'next' AND is_first AND reason IS NULL
