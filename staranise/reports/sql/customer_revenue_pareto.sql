WITH earning AS (
    SELECT customer_id, sum(amount) AS own
    FROM sales_measures
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING own > 0
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(own) OVER best AS so_far, sum(own) OVER () AS total
    FROM earning
    WINDOW best AS (ORDER BY own DESC, customer_id)
)
SELECT customer_id, own::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - own < 0.8 * total THEN 'A' WHEN so_far - own < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
