SELECT recipe_key, COLUMNS('_(id|ratio)$'),
       if(total_ratio != 0, round(raw_material_ratio / total_ratio * 10000) / 10000, NULL) AS raw_material_pct,
       if(total_ratio != 0, round(flavour_ratio / total_ratio * 10000) / 10000, NULL) AS flavour_pct,
       if(total_ratio != 0, round(ingredient_ratio / total_ratio * 10000) / 10000, NULL) AS ingredient_pct,
       heat_process, yield_percentage, batch_number
FROM int_recipes
