SELECT transaction_id, transaction_date, year_quarter, month_name, day_name, customer_id, customer_name,
       customer_country, flavour_id, flavour_scd_key, flavour_name, flavour_description, quantity_liters,
       amount_dollars
FROM stg_sales_transactions
LEFT JOIN dim_date ON date_key = transaction_date
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN (SELECT * FROM dim_flavours WHERE is_current) USING (flavour_id)
