SELECT * EXCLUDE (generation_date, batch_number) FROM latest_customer_rows
