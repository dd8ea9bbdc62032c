SELECT md5(format('{}|{}', recipe_id, batch_number)) AS recipe_key,
       COLUMNS('_(id|ratio)$'),
       raw_material_ratio + flavour_ratio + ingredient_ratio AS total_ratio,
       heat_process, yield_percentage, generation_date, batch_number
FROM stg_recipes
