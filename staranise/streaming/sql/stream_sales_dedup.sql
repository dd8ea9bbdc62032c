SELECT DISTINCT * EXCLUDE (generation_date, batch_number) FROM sales_transactions WHERE transaction_id IS NOT NULL
