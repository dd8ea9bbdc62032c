SELECT *, coalesce(customer_id IN (SELECT customer_id FROM customers), false) AS customer_known
FROM fct_sales_transactions
