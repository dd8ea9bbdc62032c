WITH batch_rows AS (
    SELECT DISTINCT ON (transaction_id, batch_number) *
    FROM stg_sales_transactions
    WHERE transaction_id IS NOT NULL
    ORDER BY generation_date DESC, customer_id DESC, flavour_id DESC, quantity_liters DESC, transaction_date DESC,
             transaction_country DESC, transaction_town DESC, postal_code DESC, amount_dollars DESC
), compared AS (
    SELECT later.transaction_id, later.batch_number, earlier.batch_number AS previous_batch,
           [name FOR name IN [
               if(later.customer_id IS DISTINCT FROM earlier.customer_id, 'customer_id', NULL),
               if(later.flavour_id IS DISTINCT FROM earlier.flavour_id, 'flavour_id', NULL),
               if(later.quantity_liters IS DISTINCT FROM earlier.quantity_liters, 'quantity_liters', NULL),
               if(later.transaction_date IS DISTINCT FROM earlier.transaction_date, 'transaction_date', NULL),
               if(later.amount_dollars IS DISTINCT FROM earlier.amount_dollars, 'amount_dollars', NULL)
           ] IF name IS NOT NULL] AS changed_columns,
           coalesce(later.quantity_liters, 0)::BIGINT - coalesce(earlier.quantity_liters, 0) AS liters_change,
           round((coalesce(later.amount_dollars, 0) - coalesce(earlier.amount_dollars, 0)) * 100) / 100
               AS revenue_change
    FROM batch_rows AS later
    ASOF JOIN batch_rows AS earlier
        ON later.transaction_id = earlier.transaction_id AND later.batch_number > earlier.batch_number
)
SELECT * FROM compared WHERE changed_columns != []
