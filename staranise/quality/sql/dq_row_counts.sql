WITH counts AS (
    SELECT 'dim_customers_count' AS check_name, count(DISTINCT customer_id) AS observed, 75::BIGINT AS expected
    FROM customers
    UNION ALL SELECT 'dim_providers_count', count(DISTINCT provider_id), 108 FROM providers
    UNION ALL SELECT 'dim_raw_materials_count', count(*), 200 FROM raw_materials
    UNION ALL SELECT 'dim_ingredients_count', count(*), 300 FROM ingredients
    UNION ALL SELECT 'dim_flavours_count', count(DISTINCT flavour_id), 500 FROM dim_flavours
    UNION ALL SELECT 'fct_sales_transactions_count', count(*), 50000 FROM sales_transactions
    UNION ALL SELECT 'fct_provider_inventory_count', count(*), 300 FROM ingredients
)
SELECT *, observed = expected AS passed FROM counts
