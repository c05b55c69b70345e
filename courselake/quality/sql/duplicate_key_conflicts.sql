SELECT payment_id, count(*) AS copies,
    count(DISTINCT (student_id, course_id, amount, payment_date, method)) AS versions,
    min(row_no) AS kept_row_no,
    bool_or(is_first AND reason IS NOT NULL) AND bool_or(reason IS NULL) AS lost_valid
FROM judged_payments
WHERE payment_id IS NOT NULL
GROUP BY payment_id
HAVING versions > 1
