WITH uses AS (
    SELECT 'raw_material' AS component_type, raw_material_id AS component_id, raw_material_ratio AS ratio,
           recipe_id, yield
    FROM recipes
    UNION ALL SELECT 'flavour', flavour_id, flavour_ratio, recipe_id, yield FROM recipes
    UNION ALL SELECT 'ingredient', ingredient_id, ingredient_ratio, recipe_id, yield FROM recipes
)
SELECT component_type, component_id, count(*) AS recipe_rows, count(DISTINCT recipe_id) AS distinct_recipes,
       avg(ratio) FILTER (ratio BETWEEN 0 AND 1) AS mean_ratio,
       max(ratio) FILTER (ratio BETWEEN 0 AND 1) AS max_ratio,
       avg(yield) FILTER (yield BETWEEN 0 AND 100) AS mean_yield
FROM uses
WHERE component_id IS NOT NULL
GROUP BY component_type, component_id
