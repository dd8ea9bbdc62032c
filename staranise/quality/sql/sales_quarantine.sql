WITH judged AS (
    SELECT transaction_id, customer_id, flavour_id, transaction_date, quantity_liters, amount_dollars, batch_number,
           [if(transaction_id IS NULL, 'null_id', NULL),
            if(count(transaction_id) OVER (PARTITION BY transaction_id) > 1, 'repeated_id', NULL),
            if(customer_id IN (SELECT customer_id FROM customers), NULL, 'unknown_customer'),
            if(flavour_id IN (SELECT flavour_id FROM dim_flavours), NULL, 'unknown_flavour'),
            if(year(transaction_date) BETWEEN 2023 AND 2025, NULL, 'date_not_in_calendar'),
            if(amount_dollars < 0, 'negative_amount', NULL),
            if(quantity_liters < 0, 'negative_quantity', NULL)] AS findings
    FROM stg_sales_transactions
)
SELECT * EXCLUDE (findings), [finding FOR finding IN findings IF finding IS NOT NULL] AS reasons
FROM judged
WHERE list_count(findings) > 0
