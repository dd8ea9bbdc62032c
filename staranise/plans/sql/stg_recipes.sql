SELECT * REPLACE (nullif(trim(heat_process), '') AS heat_process) RENAME (yield AS yield_percentage)
FROM recipes
