SELECT provider_id, trim(name) AS provider_name, trim(location_city) AS provider_city,
       trim(location_country) AS provider_country, generation_date, batch_number
FROM providers
