SELECT * FROM latest_provider_rows
