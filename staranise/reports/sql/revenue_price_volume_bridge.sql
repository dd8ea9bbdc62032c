WITH priced AS (
    SELECT transaction_country AS country, flavour_id, date_trunc('quarter', transaction_date) AS start,
           transaction_date + INTERVAL 1 YEAR <= as_of AS has_anniversary, quantity_liters AS liters,
           round(amount_dollars * 100)::BIGINT AS cents
    FROM fct_sales_transactions
    JOIN last_known_day ON transaction_date <= as_of
    WHERE flavour_id IS NOT NULL AND quantity_liters > 0 AND amount_dollars > 0
), later AS (
    SELECT country, flavour_id, start, sum(liters) AS liters, sum(cents) AS cents FROM priced GROUP BY ALL
), earlier AS (
    SELECT country, flavour_id, start + INTERVAL 1 YEAR AS start, sum(liters) AS liters, sum(cents) AS cents
    FROM priced
    WHERE has_anniversary
    GROUP BY ALL
), paired AS (
    SELECT coalesce(later.country, earlier.country) AS country, coalesce(later.start, earlier.start) AS start,
           earlier.cents AS old_cents, later.cents AS new_cents,
           floor(earlier.cents / earlier.liters * later.liters + 0.5)::BIGINT AS at_old_price
    FROM later
    FULL JOIN earlier
        ON earlier.country IS NOT DISTINCT FROM later.country AND earlier.flavour_id = later.flavour_id
       AND earlier.start = later.start
)
SELECT country, format('{}-Q{}', year(start), quarter(start)) AS year_quarter,
       coalesce(sum(old_cents), 0) / 100 AS year_ago_revenue,
       coalesce(sum(at_old_price - old_cents), 0) / 100 AS volume_effect,
       coalesce(sum(new_cents - at_old_price), 0) / 100 AS price_effect,
       sum(if(old_cents IS NULL, new_cents, 0)) / 100 AS gained_flavours_effect,
       sum(if(new_cents IS NULL, -old_cents, 0)) / 100 AS lost_flavours_effect,
       coalesce(sum(new_cents), 0) / 100 AS revenue, as_of + 1 < start + INTERVAL 3 MONTH AS is_partial
FROM paired
JOIN last_known_day ON start <= as_of
WHERE start IN (SELECT start FROM later INTERSECT SELECT start FROM earlier)
GROUP BY ALL
