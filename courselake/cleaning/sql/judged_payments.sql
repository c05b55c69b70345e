SELECT * FROM judged_payment_records WHERE file_id IS NULL
