SELECT * EXCLUDE (generation_date, batch_number) FROM latest_provider_rows
