WITH counts AS (
    SELECT 'ratios_sum_to_one' AS check_name, count(*) AS checked_rows, count(*) - count(total_ratio) AS null_rows,
           count(*) FILTER (total_ratio NOT BETWEEN 0.99 AND 1.01) AS observed
    FROM int_recipes
    UNION ALL
    SELECT 'ratios_in_unit_range', count(*), count(*) - count(total_ratio),
           count(*) FILTER (least(raw_material_ratio, flavour_ratio, ingredient_ratio) < 0
                            OR greatest(raw_material_ratio, flavour_ratio, ingredient_ratio) > 1)
    FROM int_recipes
    UNION ALL
    SELECT 'yield_in_range', count(*), count(*) - count(yield), count(*) FILTER (yield NOT BETWEEN 0 AND 100)
    FROM recipes
)
SELECT *, observed = 0 AS passed FROM counts
