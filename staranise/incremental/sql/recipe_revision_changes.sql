WITH kept AS (
    SELECT DISTINCT ON (recipe_id, batch_number) *
    FROM stg_recipes
    ORDER BY generation_date DESC, raw_material_id DESC, raw_material_ratio DESC, flavour_id DESC,
             flavour_ratio DESC, ingredient_id DESC, ingredient_ratio DESC, heat_process DESC, yield_percentage DESC
), compared AS (
    SELECT b.recipe_id, b.batch_number, a.batch_number AS previous_batch,
           [if(a.raw_material_id IS DISTINCT FROM b.raw_material_id, 'raw_material_id', NULL),
            if(a.raw_material_ratio IS DISTINCT FROM b.raw_material_ratio, 'raw_material_ratio', NULL),
            if(a.flavour_id IS DISTINCT FROM b.flavour_id, 'flavour_id', NULL),
            if(a.flavour_ratio IS DISTINCT FROM b.flavour_ratio, 'flavour_ratio', NULL),
            if(a.ingredient_id IS DISTINCT FROM b.ingredient_id, 'ingredient_id', NULL),
            if(a.ingredient_ratio IS DISTINCT FROM b.ingredient_ratio, 'ingredient_ratio', NULL),
            if(a.heat_process IS DISTINCT FROM b.heat_process, 'heat_process', NULL)] AS changed_columns,
           b.yield_percentage - a.yield_percentage AS yield_change
    FROM kept AS b
    ASOF JOIN kept AS a ON a.recipe_id = b.recipe_id AND b.batch_number > a.batch_number
)
SELECT * REPLACE ([name FOR name IN changed_columns IF name IS NOT NULL] AS changed_columns)
FROM compared
WHERE list_count(changed_columns) > 0
