WITH counts (check_name, total_rows, filled_keys, distinct_keys) AS (
    SELECT 'dim_customers_pk', count(*), count(customer_id), count(DISTINCT customer_id)
    FROM dim_customers
    UNION ALL SELECT 'dim_providers_pk', count(*), count(provider_id), count(DISTINCT provider_id)
    FROM dim_providers
    UNION ALL SELECT 'dim_raw_materials_pk', count(*), count(raw_material_id), count(DISTINCT raw_material_id)
    FROM dim_raw_materials
    UNION ALL SELECT 'dim_ingredients_pk', count(*), count(ingredient_id), count(DISTINCT ingredient_id)
    FROM dim_ingredients
    UNION ALL SELECT 'dim_flavours_pk', count(*), count(flavour_scd_key), count(DISTINCT flavour_scd_key)
    FROM dim_flavours
    UNION ALL SELECT 'dim_date_pk', count(*), count(date_key), count(DISTINCT date_key)
    FROM dim_date
    UNION ALL SELECT 'dim_recipes_pk', count(*), count(recipe_key), count(DISTINCT recipe_key)
    FROM dim_recipes
    UNION ALL SELECT 'fct_sales_transactions_pk', count(*), count(transaction_id), count(DISTINCT transaction_id)
    FROM fct_sales_transactions
    UNION ALL SELECT 'fct_provider_inventory_pk', count(*), count(ingredient_id), count(DISTINCT ingredient_id)
    FROM fct_provider_inventory
    UNION ALL SELECT 'fct_recipe_composition_pk', count(*), count(recipe_key), count(DISTINCT recipe_key)
    FROM fct_recipe_composition
)
SELECT check_name, total_rows, total_rows - filled_keys AS null_keys, distinct_keys,
       total_rows - distinct_keys AS observed, total_rows > 0 AND observed = 0 AS passed
FROM counts
