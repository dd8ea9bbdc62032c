WITH children AS (
    SELECT relationship, id IS NULL AS is_null, found FROM child_keys
    UNION ALL
    SELECT 'sales_date', transaction_date IS NULL, year(transaction_date) BETWEEN 2023 AND 2025
    FROM sales_transactions
), checks (check_name, low, high) AS (
    VALUES ('sales_customer', 0, 0), ('sales_flavour', 0, 0), ('sales_date', 0, 0), ('ingredient_provider', 2, 2),
           ('recipe_raw_material', 0, 0), ('recipe_flavour', 0, 0), ('recipe_ingredient', 1, 59999)
)
SELECT check_name, count(relationship) AS child_rows, count(*) FILTER (is_null) AS null_keys,
       count(relationship) FILTER (found IS NOT TRUE) AS observed, observed BETWEEN low AND high AS passed
FROM checks
LEFT JOIN children ON relationship = check_name
GROUP BY check_name, low, high
