WITH judged AS (
    SELECT format('{}-Q{}', year(transaction_date), quarter(transaction_date)) AS year_quarter,
           coalesce(round(amount_dollars * 100), 0)::BIGINT AS cents,
           transaction_id IS NULL OR 1 = row_number() OVER (
               PARTITION BY transaction_id
               ORDER BY batch_number DESC, generation_date DESC, customer_id DESC, flavour_id DESC,
                        quantity_liters DESC, transaction_date DESC, transaction_country DESC,
                        transaction_town DESC, postal_code DESC, amount_dollars DESC
           ) AS counts
    FROM stg_sales_transactions
)
SELECT year_quarter, count(*) AS gross_rows, count(*) FILTER (counts) AS net_rows,
       sum(cents) / 100 AS gross_revenue, sum(if(counts, cents, 0)) / 100 AS net_revenue,
       sum(if(counts, 0, cents)) / 100 AS overstatement
FROM judged
GROUP BY year_quarter
