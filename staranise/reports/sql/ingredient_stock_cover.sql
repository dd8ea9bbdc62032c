WITH usable AS (
    SELECT flavour_id, ingredient_id, ingredient_ratio / count(*) OVER (PARTITION BY flavour_id) AS share
    FROM current_recipe_rows
    WHERE flavour_id IS NOT NULL AND ingredient_id IS NOT NULL AND ingredient_ratio > 0 AND ingredient_ratio <= 1
), sold AS (
    SELECT flavour_id, sum(quantity_liters) AS liters
    FROM sales_transactions
    WHERE quantity_liters > 0 AND (SELECT as_of FROM last_known_day) - transaction_date BETWEEN 0 AND 89
    GROUP BY flavour_id
), demand AS (
    SELECT ingredient_id, count(DISTINCT flavour_id) AS flavour_count, sum(liters * share) * 1000 / 90 AS daily_grams
    FROM usable
    JOIN sold USING (flavour_id)
    GROUP BY ingredient_id
)
SELECT demand.ingredient_id, stock.ingredient_id IS NOT NULL AS in_catalogue, provider_id, flavour_count,
       if(weight_in_grams < 0, 0, weight_in_grams) AS stock_grams, daily_grams AS daily_demand_grams,
       stock_grams / daily_grams AS days_of_cover
FROM demand
LEFT JOIN (SELECT DISTINCT * FROM ingredients) AS stock ON stock.ingredient_id = demand.ingredient_id
