WITH cohorts AS (
    SELECT student_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM silver_students
), days AS (
    SELECT student_id, enroll_date AS day FROM silver_enrollment
    UNION SELECT student_id, attempt_date FROM silver_assessment
    UNION SELECT student_id, payment_date FROM silver_payments
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS month_offset,
    count(DISTINCT student_id) AS active_students, cohort_size,
    active_students / cohort_size AS retention
FROM cohorts JOIN days USING (student_id)
WHERE day >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
