WITH counts (table_name, row_count, nulls) AS (
    SELECT 'dim_customers', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dim_customers)
    UNION ALL SELECT 'dim_providers', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dim_providers)
    UNION ALL SELECT 'dim_raw_materials', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dim_raw_materials)
    UNION ALL SELECT 'dim_ingredients', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dim_ingredients)
    UNION ALL SELECT 'dim_flavours', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dim_flavours)
    UNION ALL SELECT 'dim_date', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dim_date)
    UNION ALL SELECT 'dim_recipes', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dim_recipes)
    UNION ALL SELECT 'fct_sales_transactions', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM fct_sales_transactions)
    UNION ALL SELECT 'fct_provider_inventory', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM fct_provider_inventory)
    UNION ALL SELECT 'fct_recipe_composition', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM fct_recipe_composition)
)
SELECT table_name, row_count, coalesce(nulls, 0)::BIGINT AS null_cells FROM counts
