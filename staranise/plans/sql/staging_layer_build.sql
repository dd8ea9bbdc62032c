WITH counts (table_name, row_count, nulls) AS (
    SELECT 'stg_customers', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM stg_customers)
    UNION ALL SELECT 'stg_providers', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM stg_providers)
    UNION ALL SELECT 'stg_raw_materials', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM stg_raw_materials)
    UNION ALL SELECT 'stg_ingredients', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM stg_ingredients)
    UNION ALL SELECT 'stg_flavours', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM stg_flavours)
    UNION ALL SELECT 'stg_recipes', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM stg_recipes)
    UNION ALL SELECT 'stg_sales_transactions', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM stg_sales_transactions)
)
SELECT table_name, row_count, coalesce(nulls, 0)::BIGINT AS null_cells FROM counts
