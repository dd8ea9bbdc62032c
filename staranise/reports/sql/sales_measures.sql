-- The staged sales with exact, null-free measures and the periods that reports group by.
SELECT *, transaction_country AS country, coalesce(amount_dollars, 0)::DECIMAL(18, 2) AS amount,
       coalesce(quantity_liters, 0) AS quantity, date_trunc('quarter', transaction_date)::DATE AS quarter_start,
       format('{}-Q{}', year(transaction_date), quarter(transaction_date)) AS year_quarter,
       year(transaction_date) BETWEEN 2023 AND 2025 AS in_calendar
FROM stg_sales_transactions
