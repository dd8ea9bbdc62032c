WITH batch_rows AS (
    SELECT DISTINCT ON (customer_id, batch_number) *, [customer_name, customer_city, customer_country] AS state
    FROM stg_customers
    ORDER BY generation_date DESC, customer_name DESC, customer_city DESC, customer_country DESC
), starts AS (
    SELECT *
    FROM batch_rows
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY batch_number)
)
SELECT md5(format('{}|{}|{}', customer_id, generation_date, batch_number)) AS customer_scd_key,
       customer_id, customer_name, customer_city, customer_country, generation_date AS valid_from,
       lead(generation_date) OVER in_time AS valid_to, lead(batch_number) OVER in_time IS NULL AS is_current,
       batch_number AS source_batch_number
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY batch_number)
