WITH placed AS (
    SELECT *, min(batch_number) OVER (PARTITION BY transaction_id) AS first_batch,
           generation_date - transaction_date AS delay
    FROM sales_measures
)
SELECT batch_number, count(*) AS row_count, count(*) - count(transaction_id) AS null_id_rows,
       count(DISTINCT transaction_id) FILTER (batch_number = first_batch) AS new_transactions,
       count(DISTINCT transaction_id) FILTER (batch_number > first_batch) AS restated_transactions,
       count(transaction_id) - count(DISTINCT transaction_id) AS surplus_rows,
       count(*) FILTER (delay > 45) AS late_rows, max(delay)::INT AS max_delay_days,
       sum(amount)::DOUBLE AS revenue
FROM placed
GROUP BY batch_number
