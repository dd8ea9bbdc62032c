WITH placed AS (
    SELECT transaction_year_quarter AS year_quarter, coalesce(round(amount_dollars * 100), 0)::BIGINT AS cents,
           customer_country AS country_now,
           (SELECT version.customer_country
            FROM customer_history AS version
            WHERE version.customer_id = sale.customer_id AND valid_from <= transaction_date
              AND (valid_to IS NULL OR valid_to > transaction_date)
            ORDER BY source_batch_number DESC
            LIMIT 1) AS country_then
    FROM fct_sales_transactions AS sale
    LEFT JOIN dim_customers USING (customer_id)
), bookings (year_quarter, customer_country, cents_then, cents_now) AS (
    SELECT year_quarter, country_then, cents, 0 FROM placed
    UNION ALL SELECT year_quarter, country_now, 0, cents FROM placed
)
SELECT year_quarter, customer_country, sum(cents_then) / 100 AS revenue_then, sum(cents_now) / 100 AS revenue_now
FROM bookings
GROUP BY ALL
