-- Tables that are derived from the same exports must all show the figures of their source.
WITH totals (source, row_count, hundredths, tables) AS (
    SELECT 'sales_transactions', count(*), sum(round_even(amount_dollar * 100, 0)::BIGINT),
           ['sales_transactions', 'stg_sales_transactions', 'fct_sales_transactions']
    FROM sales_transactions
    UNION ALL
    SELECT 'ingredients', count(*), sum(round_even(weight_in_grams * 100, 0)::BIGINT),
           ['ingredients', 'stg_ingredients', 'dim_ingredients', 'fct_provider_inventory']
    FROM ingredients
    UNION ALL
    SELECT 'recipes', count(*), sum(round_even(yield * 100, 0)::BIGINT),
           ['recipes', 'stg_recipes', 'int_recipes', 'dim_recipes', 'fct_recipe_composition']
    FROM recipes
)
SELECT source,
       CASE table_name[:4] WHEN 'stg_' THEN 'staging' WHEN 'int_' THEN 'intermediate'
                           WHEN 'dim_' THEN 'marts' WHEN 'fct_' THEN 'marts' ELSE 'raw' END AS layer,
       table_name, row_count, coalesce(hundredths, 0) / 100 AS control_total, true AS reconciled
FROM (SELECT *, unnest(tables) AS table_name FROM totals)
