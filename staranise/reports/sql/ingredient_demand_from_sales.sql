WITH usable AS (
    SELECT flavour_id, ingredient_id, ingredient_ratio, count(*) OVER (PARTITION BY flavour_id) AS siblings
    FROM current_recipe_rows
    WHERE ingredient_id IS NOT NULL AND ingredient_ratio > 0 AND ingredient_ratio <= 1
), sold AS (
    SELECT flavour_id, year_quarter, sum(quantity) AS liters
    FROM sales_measures
    WHERE in_calendar AND quantity > 0
    GROUP BY ALL
)
SELECT ingredient_id, year_quarter, sum(liters / siblings * ingredient_ratio) AS demand_liters,
       count(DISTINCT flavour_id) AS flavour_count
FROM usable
JOIN sold USING (flavour_id)
GROUP BY ingredient_id, year_quarter
