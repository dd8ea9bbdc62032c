SELECT year_quarter AS transaction_year_quarter,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) AS rows_after,
       sum(amount)::DOUBLE AS revenue, bool_or(is_new) AS rewritten
FROM (SELECT *, batch_number = max(batch_number) OVER () AS is_new FROM sales_measures)
GROUP BY year_quarter
