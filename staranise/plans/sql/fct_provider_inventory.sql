SELECT stock.* EXCLUDE (provider_id), provider.*
FROM dim_ingredients AS stock
LEFT JOIN dim_providers AS provider ON provider.provider_id = stock.provider_id
