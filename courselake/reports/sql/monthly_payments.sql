SELECT date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS payment_count,
    sum(amount)::DOUBLE AS total_monthly_revenue
FROM silver_payments
GROUP BY ALL
