SELECT file_name, line_number, cell['transaction_id']::BIGINT AS transaction_id,
       cell['customer_id']::BIGINT AS customer_id, cell['flavour_id']::BIGINT AS flavour_id,
       try_cast(round_even(cell['quantity_liters']::DOUBLE, 0) AS INT) AS quantity_liters,
       cell['transaction_date']::DATE AS transaction_date,
       upper(trim(cell['transaction_country'])) AS transaction_country,
       trim(cell['transaction_town']) AS transaction_town, trim(cell['postal_code']) AS postal_code,
       cell['amount_dollar']::DOUBLE AS amount_dollars, cell['generation_date']::DATE AS generation_date,
       cell['batch_number']::INT AS batch_number
FROM landed_records
WHERE source = 'sales_transactions' AND reason IS NULL
