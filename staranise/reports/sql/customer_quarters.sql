SELECT customer_id, quarter_start, year_quarter, sum(amount) AS amount
FROM sales_measures
WHERE in_calendar AND customer_id IS NOT NULL
GROUP BY ALL
