SELECT student_id, sum(amount)::DECIMAL(28, 2) AS total_spent, rank() OVER by_spend AS spend_rank,
    (sum(sum(amount)) OVER by_spend)::DOUBLE / (sum(sum(amount)) OVER ())::DOUBLE
        AS cumulative_share
FROM silver_payments
GROUP BY student_id
WINDOW by_spend AS (ORDER BY sum(amount) DESC)
