WITH former AS (
    SELECT customer_id FROM customers GROUP BY customer_id
    HAVING max(batch_number) < (SELECT max(batch_number) FROM customers)
), customer_rows (table_name, customer_id, cells) AS (
    SELECT 'customers', customer_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM customers
    UNION ALL SELECT 'stg_customers', customer_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM stg_customers
    UNION ALL SELECT 'int_customers', customer_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM int_customers
    UNION ALL SELECT 'dim_customers', customer_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM dim_customers
), sales_rows (table_name, customer_id, cells, place) AS (
    SELECT 'sales_transactions', customer_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)), [transaction_town, postal_code]
    FROM sales_transactions
    UNION ALL
    SELECT 'stg_sales_transactions', customer_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)),
           [transaction_town, postal_code]
    FROM stg_sales_transactions
    UNION ALL
    SELECT 'fct_sales_transactions', customer_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)),
           [transaction_town, postal_code]
    FROM fct_sales_transactions
), judged AS (
    SELECT table_name, former.customer_id IS NOT NULL AS erased,
           place IS NOT NULL OR NOT erased AS stays,
           len(cells) - list_count(cells) + if(erased, 1 + list_count(place), 0) AS nulls
    FROM (SELECT * FROM customer_rows UNION ALL BY NAME SELECT * FROM sales_rows)
    LEFT JOIN former USING (customer_id)
), listed AS (
    SELECT unnest(['customers', 'stg_customers', 'int_customers', 'dim_customers', 'sales_transactions',
                   'stg_sales_transactions', 'fct_sales_transactions']) AS table_name
)
SELECT table_name, count(erased) AS rows_before, count(*) FILTER (erased) AS erased_rows,
       count(*) FILTER (stays) AS rows_after, coalesce(sum(nulls) FILTER (stays), 0)::BIGINT AS null_cells
FROM listed
LEFT JOIN judged USING (table_name)
GROUP BY table_name
