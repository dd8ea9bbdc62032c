SELECT DATE '2023-01-01' + range::INT AS date_key, year(date_key)::INT AS year,
       quarter(date_key)::INT AS quarter, month(date_key)::INT AS month, day(date_key)::INT AS day_of_month,
       dayofweek(date_key)::INT AS day_of_week, monthname(date_key) AS month_name,
       dayname(date_key) AS day_name, format('{}-Q{}', year, quarter) AS year_quarter
FROM range(1096)
