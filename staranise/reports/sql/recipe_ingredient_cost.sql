SELECT recipe_id, batch_number, ingredient_id, provider_id, cost_per_gram,
       if(total_ratio > 0, 1000 * cost_per_gram * ingredient_ratio / total_ratio, NULL) AS cost_per_kg_mix,
       if(yield_percentage > 0 AND yield_percentage <= 100, cost_per_kg_mix * 100 / yield_percentage, NULL)
           AS cost_per_kg_product
FROM int_recipes
LEFT JOIN (SELECT DISTINCT * FROM dim_ingredients) USING (ingredient_id)
