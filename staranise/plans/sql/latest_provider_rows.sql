SELECT DISTINCT ON (provider_id) *
FROM stg_providers
ORDER BY batch_number DESC, generation_date DESC, provider_name DESC, provider_city DESC, provider_country DESC
