SELECT DISTINCT ON (sale_number) transaction_id, transaction_date, sale.flavour_id, amount_dollars,
       flavour_scd_key, source_batch_number, flavour_description, is_current
FROM (SELECT *, row_number() OVER () AS sale_number FROM stg_sales_transactions) AS sale
LEFT JOIN flavour_scd2_all_batches AS version
    ON version.flavour_id = sale.flavour_id AND valid_from <= transaction_date
       AND coalesce(valid_to, DATE 'infinity') > transaction_date
ORDER BY source_batch_number DESC
