SELECT CASE WHEN generation_date IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'unparsed' ELSE shape END
           AS date_format,
       count(*) AS row_count, count(DISTINCT generation_date) AS distinct_texts,
       min(parsed) AS first_date, max(parsed) AS last_date
FROM ingredients
LEFT JOIN ingredient_dates ON date_text = generation_date
GROUP BY ALL
