SELECT * EXCLUDE (payment_count) FROM monthly_payments
