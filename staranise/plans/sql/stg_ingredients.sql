SELECT ingredient_id, trim(name) AS ingredient_name, trim(chemical_formula) AS chemical_formula,
       weight_in_grams, cost_per_gram, provider_id, parsed AS generation_date, batch_number
FROM ingredients
LEFT JOIN ingredient_dates ON date_text = generation_date
