SELECT DISTINCT ON (flavour_id) flavour_id, recipe_id, batch_number, yield_percentage,
       count(DISTINCT recipe_id) OVER (PARTITION BY flavour_id) AS candidate_recipes
FROM current_recipe_rows
WHERE flavour_id IS NOT NULL AND total_ratio BETWEEN 0.99 AND 1.01 AND yield_percentage BETWEEN 0 AND 100
      AND raw_material_ratio BETWEEN 0 AND 1 AND flavour_ratio BETWEEN 0 AND 1 AND ingredient_ratio BETWEEN 0 AND 1
ORDER BY yield_percentage DESC, recipe_id
