SELECT transaction_date, country, count(*) AS sales_rows, sum(quantity)::BIGINT AS liters,
       sum(amount)::DOUBLE AS revenue
FROM sales_measures
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, country
