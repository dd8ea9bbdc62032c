WITH keyed AS (
    SELECT 'customers' AS table_name, customer_id::VARCHAR AS key_value, batch_number, to_json(t) AS content
    FROM customers AS t
    UNION ALL SELECT 'providers', provider_id::VARCHAR, batch_number, to_json(t) FROM providers AS t
    UNION ALL SELECT 'flavours', flavour_id::VARCHAR, batch_number, to_json(t) FROM flavours AS t
    UNION ALL SELECT 'recipes', recipe_id, batch_number, to_json(t) FROM recipes AS t
    UNION ALL SELECT 'ingredients', ingredient_id::VARCHAR, NULL, to_json(t) FROM ingredients AS t
    UNION ALL SELECT 'sales_transactions', transaction_id::VARCHAR, NULL, to_json(t) FROM sales_transactions AS t
)
SELECT table_name, key_value, batch_number, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
       distinct_rows > 1 AS conflicting
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value, batch_number
HAVING row_count > 1
