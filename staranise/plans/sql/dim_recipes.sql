SELECT recipe_key, recipe_id, heat_process, yield_percentage, batch_number FROM int_recipes
