SELECT date_trunc('month', payment_date)::DATE AS payment_month,
    if(is_first, coalesce(reason, 'kept'), 'duplicate') AS outcome,
    count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM judged_payments
GROUP BY ALL
