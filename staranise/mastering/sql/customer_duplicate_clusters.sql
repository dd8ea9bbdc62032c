-- Every id takes over the lowest label among its neighbours until nothing changes.
WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id AS a,
           min(customer_id) OVER (
               PARTITION BY [translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                             FOR text IN [customer_name, customer_city]]
           ) AS b
    FROM stg_customers
    WHERE customer_name != '' AND customer_city != ''
), reached (id, lowest) USING KEY (id) AS (
    SELECT DISTINCT customer_id, customer_id FROM customers
    UNION ALL
    SELECT b, min(changed.lowest)
    FROM reached AS changed
    JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = changed.id
    JOIN recurring.reached AS known ON known.id = b AND known.lowest > changed.lowest
    GROUP BY b
)
SELECT id AS customer_id, lowest AS master_customer_id, count(*) OVER (PARTITION BY lowest) AS cluster_size
FROM reached
