WITH spans AS (
    SELECT transaction_id, min(batch_number) AS first_batch,
           (SELECT max(batch_number) FROM sales_transactions) AS newest_batch
    FROM sales_transactions
    GROUP BY transaction_id
)
SELECT DISTINCT ON (transaction_id) sale.*,
       CASE newest_batch WHEN first_batch THEN 'inserted' WHEN batch_number THEN 'updated' ELSE 'kept' END
           AS merge_action
FROM stg_sales_transactions AS sale
JOIN spans USING (transaction_id)
ORDER BY batch_number DESC, generation_date DESC, customer_id DESC, flavour_id DESC, quantity_liters DESC,
         transaction_date DESC, transaction_country DESC, transaction_town DESC, postal_code DESC,
         amount_dollars DESC
