SELECT raw_material_id, raw_material_name, heat_process, count(*) AS recipe_rows,
       avg(yield_percentage) AS mean_yield, median(yield_percentage) AS median_yield,
       stddev_samp(yield_percentage) AS stddev_yield
FROM stg_recipes
LEFT JOIN dim_raw_materials USING (raw_material_id)
WHERE yield_percentage BETWEEN 0 AND 100
GROUP BY ALL
