WITH stock AS (
    SELECT provider_id, provider_name, provider_country, count(ingredient_id) AS ingredient_count,
           coalesce(sum(total_ingredient_value::DECIMAL(18, 2)), 0) AS own
    FROM dim_providers
    LEFT JOIN (SELECT DISTINCT * FROM dim_ingredients) USING (provider_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (own), own::DOUBLE AS stock_value,
       row_number() OVER (PARTITION BY provider_country ORDER BY own DESC, provider_id)::INT AS country_rank,
       if(sum(own) OVER country > 0, own::DOUBLE / sum(own) OVER country, NULL) AS country_share
FROM stock
WINDOW country AS (PARTITION BY provider_country)
