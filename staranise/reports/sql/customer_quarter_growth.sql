WITH spine AS (
    SELECT customer_id,
           unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM customer_quarters
    GROUP BY customer_id
), filled AS (
    SELECT customer_id, quarter_start, coalesce(amount, 0)::DOUBLE AS revenue
    FROM spine
    LEFT JOIN customer_quarters USING (customer_id, quarter_start)
)
SELECT customer_id, format('{}-Q{}', year(quarter_start), quarter(quarter_start)) AS year_quarter, revenue,
       lag(revenue, 1) OVER quarters AS previous_revenue, lag(revenue, 4) OVER quarters AS year_ago_revenue,
       if(previous_revenue > 0, (revenue - previous_revenue) / previous_revenue, NULL) AS quarter_growth,
       if(year_ago_revenue > 0, (revenue - year_ago_revenue) / year_ago_revenue, NULL) AS year_growth
FROM filled
WINDOW quarters AS (PARTITION BY customer_id ORDER BY quarter_start)
