SELECT max(transaction_date) AS as_of FROM sales_transactions WHERE transaction_date <= generation_date
