SELECT customer_id, trim(name) AS customer_name, trim(location_city) AS customer_city,
       trim(location_country) AS customer_country, generation_date, batch_number
FROM customers
