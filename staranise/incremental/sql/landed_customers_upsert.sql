WITH offered AS (
    SELECT * FROM latest_customer_rows
    UNION ALL
    SELECT cell['customer_id']::BIGINT, trim(cell['name']), trim(cell['location_city']),
           trim(cell['location_country']), cell['generation_date']::DATE, cell['batch_number']::INT
    FROM landed_records
    WHERE source = 'customers' AND reason IS NULL
), merged AS (
    SELECT DISTINCT ON (customer_id) *
    FROM offered
    WHERE customer_id IS NOT NULL AND batch_number IS NOT NULL
    ORDER BY batch_number DESC, generation_date DESC, customer_name DESC, customer_city DESC, customer_country DESC
)
SELECT merged.*,
       CASE WHEN old.customer_id IS NULL THEN 'inserted'
            WHEN old.customer_name IS DISTINCT FROM merged.customer_name
                 OR old.customer_city IS DISTINCT FROM merged.customer_city
                 OR old.customer_country IS DISTINCT FROM merged.customer_country THEN 'updated'
            ELSE 'unchanged'
       END AS merge_action
FROM merged
LEFT JOIN dim_customers AS old ON old.customer_id = merged.customer_id
