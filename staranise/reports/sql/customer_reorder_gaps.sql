WITH order_dates AS (
    SELECT DISTINCT customer_id, flavour_id, transaction_date AS day
    FROM sales_measures
    WHERE in_calendar AND quantity > 0 AND customer_id IS NOT NULL AND flavour_id IS NOT NULL
)
SELECT customer_id, flavour_id, count(*) AS order_days, max(day) AS last_order,
       min(gap)::INT AS min_gap_days, median(gap)::DOUBLE AS median_gap_days, max(gap)::INT AS max_gap_days
FROM (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, flavour_id ORDER BY day) AS gap FROM order_dates)
GROUP BY customer_id, flavour_id
HAVING order_days > 1
