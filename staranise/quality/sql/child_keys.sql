-- Every foreign key value of the sources, and whether its dimension has it.
SELECT 'sales_customer' AS relationship, customer_id AS id, batch_number,
       id IN (SELECT customer_id FROM customers) AS found FROM sales_transactions
UNION ALL SELECT 'sales_flavour', flavour_id, batch_number,
       flavour_id IN (SELECT flavour_id FROM dim_flavours) FROM sales_transactions
UNION ALL SELECT 'ingredient_provider', provider_id, batch_number,
       provider_id IN (SELECT provider_id FROM providers) FROM ingredients
UNION ALL SELECT 'recipe_raw_material', raw_material_id, batch_number,
       raw_material_id IN (SELECT raw_material_id FROM raw_materials) FROM recipes
UNION ALL SELECT 'recipe_flavour', flavour_id, batch_number,
       flavour_id IN (SELECT flavour_id FROM dim_flavours) FROM recipes
UNION ALL SELECT 'recipe_ingredient', ingredient_id, batch_number,
       ingredient_id IN (SELECT ingredient_id FROM ingredients) FROM recipes
