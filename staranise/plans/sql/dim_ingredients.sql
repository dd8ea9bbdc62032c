SELECT * EXCLUDE (provider_id, generation_date, batch_number),
       round(weight_in_grams * cost_per_gram * 100) / 100 AS total_ingredient_value,
       provider_id
FROM stg_ingredients
