WITH active AS (
    SELECT customer_id, date_trunc('quarter', transaction_date) AS start,
           coalesce(sum(round(amount_dollar * 100)::BIGINT), 0) AS cents,
           list(start) OVER (PARTITION BY customer_id) AS starts
    FROM sales_transactions
    WHERE customer_id IS NOT NULL AND transaction_date <= (SELECT as_of FROM last_known_day)
    GROUP BY customer_id, start
), movements AS (
    SELECT start, cents,
           CASE WHEN start = list_min(starts) THEN 'new'
                WHEN list_contains(starts, start - INTERVAL 3 MONTH) THEN 'retained'
                ELSE 'won_back'
           END AS movement
    FROM active
    UNION ALL
    SELECT start + INTERVAL 3 MONTH, cents, 'lost' FROM active WHERE NOT list_contains(starts, start + INTERVAL 3 MONTH)
)
SELECT format('{}-Q{}', year(start), quarter(start)) AS year_quarter, movement, count(*) AS customers,
       sum(cents) / 100 AS revenue, as_of + 1 < start + INTERVAL 3 MONTH AS is_partial
FROM movements
JOIN last_known_day ON start <= as_of
GROUP BY ALL
