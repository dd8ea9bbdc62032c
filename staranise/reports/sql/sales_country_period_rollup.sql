SELECT CASE grouping(country, year, quarter)
            WHEN 0 THEN 'country_quarter' WHEN 1 THEN 'country_year' WHEN 3 THEN 'country'
            WHEN 4 THEN 'quarter' WHEN 5 THEN 'year' ELSE 'total'
       END AS grain,
       country, year, quarter, count(*) AS sales_rows, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS liters, sum(amount)::DOUBLE AS revenue
FROM (SELECT *, year(transaction_date)::INT AS year, quarter(transaction_date)::INT AS quarter FROM sales_measures)
GROUP BY ROLLUP (country), ROLLUP (year, quarter)
HAVING count(*) > 0
