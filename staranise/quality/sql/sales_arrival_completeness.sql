WITH arrivals AS (
    SELECT date_trunc('month', transaction_date)::DATE AS sales_month, batch_number, count(*) AS sales_rows,
           coalesce(sum(round(amount_dollar * 100)::BIGINT), 0) AS cents
    FROM sales_transactions
    GROUP BY ALL
)
SELECT own.sales_month, own.batch_number, own.sales_rows, own.cents / 100 AS revenue,
       sum(other.cents) FILTER (other.batch_number <= own.batch_number) / 100 AS revenue_so_far,
       sum(other.sales_rows) FILTER (other.batch_number <= own.batch_number) / sum(other.sales_rows) AS completeness
FROM arrivals AS own
JOIN arrivals AS other ON other.sales_month IS NOT DISTINCT FROM own.sales_month
GROUP BY own.sales_month, own.batch_number, own.sales_rows, own.cents
