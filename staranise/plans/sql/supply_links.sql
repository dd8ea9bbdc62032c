SELECT DISTINCT flavour_id, provider_id
FROM recipes
JOIN (SELECT DISTINCT ingredient_id, provider_id FROM ingredients) USING (ingredient_id)
WHERE flavour_id IS NOT NULL AND provider_id IN (SELECT provider_id FROM providers)
