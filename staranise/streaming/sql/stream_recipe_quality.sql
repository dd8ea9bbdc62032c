WITH judged AS (
    SELECT batch_number, total_ratio NOT BETWEEN 0.99 AND 1.01 AS off_total,
           least(raw_material_ratio, flavour_ratio, ingredient_ratio) < 0
               OR greatest(raw_material_ratio, flavour_ratio, ingredient_ratio) > 1 AS off_ratio,
           yield_percentage NOT BETWEEN 0 AND 100 AS off_yield,
           ingredient_id IN (SELECT ingredient_id FROM ingredients) AS is_known
    FROM int_recipes
)
SELECT batch_number, count(*) AS row_count, count(*) FILTER (off_total) AS bad_total,
       count(*) FILTER (off_ratio) AS bad_ratio, count(*) FILTER (off_yield) AS bad_yield,
       count(*) FILTER (off_total OR off_ratio OR off_yield) AS quarantined,
       count(*) FILTER (is_known IS NOT TRUE) AS unknown_ingredient
FROM judged
GROUP BY batch_number
