SELECT method, count(*) AS payment_count, sum(amount)::DOUBLE AS total_revenue,
    (20000 * count(*) + payments) // (2 * payments) / 100 AS percentage_of_payments,
    max(payment_date) AS last_payment_date
FROM (SELECT *, count(*) OVER () AS payments FROM silver_payments)
GROUP BY method, payments
