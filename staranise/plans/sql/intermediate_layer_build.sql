WITH counts (table_name, row_count, nulls) AS (
    SELECT 'int_customers', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dim_customers)
    UNION ALL SELECT 'int_providers', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dim_providers)
    UNION ALL SELECT 'int_flavours_scd2', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM int_flavours_scd2)
    UNION ALL SELECT 'int_recipes', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM int_recipes)
), distincts (table_name, distinct_ids, distinct_keys) AS (
    SELECT 'int_customers', count(DISTINCT customer_id), count(DISTINCT customer_id) FROM customers
    UNION ALL SELECT 'int_providers', count(DISTINCT provider_id), count(DISTINCT provider_id) FROM providers
    UNION ALL SELECT 'int_flavours_scd2', count(DISTINCT flavour_id), count(DISTINCT flavour_scd_key)
    FROM int_flavours_scd2
    UNION ALL SELECT 'int_recipes', count(DISTINCT recipe_id), count(DISTINCT recipe_key) FROM int_recipes
)
SELECT table_name, row_count, distinct_ids, distinct_keys, coalesce(nulls, 0)::BIGINT AS null_cells
FROM counts
JOIN distincts USING (table_name)
