WITH offers AS (
    SELECT *, first_value(ingredient_id) OVER cheapest AS best_ingredient_id,
           first_value(provider_id) OVER cheapest AS best_provider_id
    FROM (SELECT DISTINCT * FROM dim_ingredients)
    WHERE cost_per_gram > 0 AND chemical_formula != '' AND provider_id IN (SELECT provider_id FROM providers)
    WINDOW cheapest AS (PARTITION BY chemical_formula ORDER BY cost_per_gram, ingredient_id)
)
SELECT chemical_formula, count(*) AS offer_count, count(DISTINCT provider_id) AS provider_count,
       best_ingredient_id, best_provider_id, min(cost_per_gram) AS best_cost,
       min(cost_per_gram) FILTER (provider_id != best_provider_id) AS next_best_cost,
       max(cost_per_gram) AS highest_cost
FROM offers
GROUP BY chemical_formula, best_ingredient_id, best_provider_id
HAVING provider_count > 1
