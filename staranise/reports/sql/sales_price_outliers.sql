WITH priced AS (
    SELECT transaction_id, batch_number, flavour_id, quantity_liters, amount_dollars,
           amount_dollars / quantity_liters AS unit_price
    FROM stg_sales_transactions
    WHERE amount_dollars > 0 AND quantity_liters > 0
), usual AS (
    SELECT flavour_id, median(unit_price) AS median_price FROM priced GROUP BY flavour_id HAVING count(*) >= 5
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced
JOIN usual USING (flavour_id)
WHERE unit_price NOT BETWEEN median_price / 3 AND median_price * 3
