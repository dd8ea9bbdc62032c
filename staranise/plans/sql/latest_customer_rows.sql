SELECT DISTINCT ON (customer_id) *
FROM stg_customers
ORDER BY batch_number DESC, generation_date DESC, customer_name DESC, customer_city DESC, customer_country DESC
