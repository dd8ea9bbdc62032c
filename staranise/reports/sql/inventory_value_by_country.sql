SELECT provider_country, sum(total_ingredient_value::DECIMAL(18, 2))::DOUBLE AS total_value,
       row_number() OVER (ORDER BY total_value DESC, provider_country)::INT AS value_rank
FROM fct_provider_inventory
GROUP BY provider_country
