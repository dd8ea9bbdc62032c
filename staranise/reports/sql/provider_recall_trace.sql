WITH tainted AS (
    SELECT flavour_id, generation_date AS since,
           (SELECT min(newer.generation_date) FROM recipes AS newer
            WHERE newer.recipe_id = recipe.recipe_id AND newer.batch_number > recipe.batch_number) AS until
    FROM recipes AS recipe
    WHERE ingredient_id IN (SELECT ingredient_id FROM ingredients WHERE provider_id = 1)
)
SELECT customer_id, flavour_id, count(*) AS sales_rows, sum(quantity_liters)::BIGINT AS liters,
       min(transaction_date) AS first_sale, max(transaction_date) AS last_sale
FROM sales_transactions AS sale
WHERE quantity_liters > 0 AND EXISTS (
    SELECT 1 FROM tainted
    WHERE tainted.flavour_id = sale.flavour_id
      AND coalesce(since <= transaction_date, true) AND coalesce(transaction_date < until, true))
GROUP BY ALL
