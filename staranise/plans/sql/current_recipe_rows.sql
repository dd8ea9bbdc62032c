SELECT *
FROM int_recipes
WHERE recipe_id IS NOT NULL
QUALIFY batch_number = max(batch_number) OVER (PARTITION BY recipe_id)
