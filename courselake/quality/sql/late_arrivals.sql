WITH delays AS (
    SELECT attempt_date, max(attempt_date) OVER (ORDER BY row_no) - attempt_date AS delay
    FROM judged_assessment
    WHERE attempt_date IS NOT NULL
)
SELECT date_trunc('month', attempt_date)::DATE AS attempt_month, count(*) AS row_count,
    count(*) FILTER (WHERE delay > 7) AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM delays
GROUP BY ALL
