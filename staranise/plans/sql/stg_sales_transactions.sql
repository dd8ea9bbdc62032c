SELECT * REPLACE (upper(trim(transaction_country)) AS transaction_country,
                  trim(transaction_town) AS transaction_town,
                  trim(postal_code) AS postal_code)
         RENAME (amount_dollar AS amount_dollars)
FROM sales_transactions
