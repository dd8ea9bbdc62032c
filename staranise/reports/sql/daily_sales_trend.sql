WITH sold AS (
    SELECT country, transaction_date AS date_key, amount FROM sales_measures WHERE in_calendar
), padded AS (
    SELECT * FROM sold
    UNION ALL
    SELECT country, DATE '2023-01-01' + unnest(range(1096))::INT, NULL FROM (SELECT DISTINCT country FROM sold)
), daily AS (
    SELECT country, date_key, count(amount) AS sales_rows, coalesce(sum(amount), 0) AS total FROM padded GROUP BY ALL
)
SELECT country, date_key, sales_rows, total::DOUBLE AS revenue,
       sum(total) OVER (PARTITION BY country ORDER BY date_key ROWS 6 PRECEDING)::DOUBLE AS revenue_7d,
       sum(total) OVER (PARTITION BY country ORDER BY date_key ROWS 27 PRECEDING)::DOUBLE AS revenue_28d,
       sum(total) OVER (PARTITION BY country, year(date_key) ORDER BY date_key)::DOUBLE AS revenue_ytd
FROM daily
