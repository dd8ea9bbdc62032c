SELECT country, year_quarter,
       row_number() OVER (PARTITION BY country, year_quarter ORDER BY revenue DESC, flavour_id)::INT AS flavour_rank,
       flavour_id, flavour_name, liters, revenue
FROM (
    SELECT country, year_quarter, flavour_id, sum(quantity)::BIGINT AS liters, sum(amount)::DOUBLE AS revenue
    FROM sales_measures
    WHERE flavour_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (SELECT * FROM dim_flavours WHERE is_current) USING (flavour_id)
QUALIFY flavour_rank <= 3
