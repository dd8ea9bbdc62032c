SELECT * EXCLUDE (generation_date, batch_number),
       year(transaction_date)::INT AS transaction_year,
       quarter(transaction_date)::INT AS transaction_quarter,
       format('{}-Q{}', transaction_year, transaction_quarter) AS transaction_year_quarter
FROM stg_sales_transactions
