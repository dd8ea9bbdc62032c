SELECT row_number() OVER (ORDER BY total DESC, customer_name)::INT AS sales_rank, customer_name,
       total::DOUBLE AS total_sales
FROM (
    SELECT customer_name, sum(amount_dollar::DECIMAL(18, 2)) AS total
    FROM sales_transactions
    JOIN dim_customers USING (customer_id)
    GROUP BY customer_name
)
QUALIFY sales_rank <= 5
