WITH counts AS (
    SELECT 'amounts_non_negative' AS check_name, count(*) FILTER (amount_dollar < 0) AS observed,
           count(*) FILTER (amount_dollar = 0) AS zero_rows, count(*) - count(amount_dollar) AS null_rows,
           22 AS known_zeros
    FROM sales_transactions
    UNION ALL
    SELECT 'quantities_non_negative', count(*) FILTER (quantity_liters < 0),
           count(*) FILTER (quantity_liters = 0), count(*) - count(quantity_liters), 475
    FROM sales_transactions
    UNION ALL
    SELECT 'dates_in_range', count(*) FILTER (year(transaction_date) NOT BETWEEN 2023 AND 2025),
           NULL, count(*) - count(transaction_date), NULL
    FROM sales_transactions
    UNION ALL
    SELECT 'ingredient_weights_positive', count(*) FILTER (weight_in_grams <= 0),
           count(*) FILTER (weight_in_grams = 0), count(*) - count(weight_in_grams), NULL
    FROM ingredients
    UNION ALL
    SELECT 'ingredient_values_positive', count(*) FILTER (total_ingredient_value <= 0),
           count(*) FILTER (total_ingredient_value = 0), count(*) - count(total_ingredient_value), NULL
    FROM dim_ingredients
)
SELECT * EXCLUDE (known_zeros), observed = 0 AND coalesce(zero_rows = known_zeros, true) AS passed FROM counts
