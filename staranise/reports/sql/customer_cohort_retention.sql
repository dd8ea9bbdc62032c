WITH members AS (
    SELECT customer_id, min(quarter_start) AS first_quarter, min(year_quarter) AS cohort_quarter,
           count(*) OVER (PARTITION BY min(quarter_start)) AS cohort_size
    FROM customer_quarters
    GROUP BY customer_id
)
SELECT cohort_quarter, date_diff('quarter', first_quarter, quarter_start)::INT AS quarters_since, cohort_size,
       count(*) AS active_customers, active_customers / cohort_size AS retention, sum(amount)::DOUBLE AS revenue
FROM customer_quarters
JOIN members USING (customer_id)
GROUP BY cohort_quarter, quarters_since, cohort_size
