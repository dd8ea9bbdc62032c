SELECT transaction_date, count(*) AS sales_rows,
       count(*) FILTER (transaction_date > generation_date) AS postdated_rows,
       coalesce(sum(round(amount_dollars * 100)::BIGINT), 0) / 100 AS revenue,
       min(batch_number) AS first_batch, max(batch_number) AS last_batch
FROM stg_sales_transactions
WHERE transaction_date IS NULL OR year(transaction_date) NOT BETWEEN 2023 AND 2025
GROUP BY transaction_date
