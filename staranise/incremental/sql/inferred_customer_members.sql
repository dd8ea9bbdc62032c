WITH first_sales AS (
    SELECT customer_id, min(batch_number) AS first_sales_batch
    FROM sales_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT known.*, false AS is_inferred, first_sales_batch
FROM dim_customers AS known LEFT JOIN first_sales USING (customer_id)
UNION ALL
SELECT customer_id, 'Unknown', 'Unknown', 'Unknown', true, first_sales_batch
FROM first_sales ANTI JOIN customers USING (customer_id)
