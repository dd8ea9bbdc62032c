WITH unused AS (
    SELECT 'customer_without_sales' AS finding, customer_id AS member_id, batch_number
    FROM customers ANTI JOIN sales_transactions USING (customer_id)
    UNION ALL SELECT 'provider_without_ingredients', provider_id, batch_number
    FROM providers ANTI JOIN ingredients USING (provider_id)
    UNION ALL SELECT 'raw_material_without_recipes', raw_material_id, batch_number
    FROM raw_materials ANTI JOIN recipes USING (raw_material_id)
    UNION ALL SELECT 'ingredient_without_recipes', ingredient_id, batch_number
    FROM ingredients ANTI JOIN recipes USING (ingredient_id)
    UNION ALL SELECT 'flavour_without_recipes', flavour_id, batch_number
    FROM flavours ANTI JOIN recipes USING (flavour_id)
    UNION ALL SELECT 'flavour_without_sales', flavour_id, batch_number
    FROM flavours ANTI JOIN sales_transactions USING (flavour_id)
)
SELECT finding, member_id, max(batch_number) AS last_batch FROM unused GROUP BY ALL
