-- The columns of each source in their order, with the types under which its CSV files are read.
WITH described AS (
    SELECT 'customers' AS source, row_number() OVER () AS place, * FROM (DESCRIBE customers)
    UNION ALL SELECT 'providers', row_number() OVER (), * FROM (DESCRIBE providers)
    UNION ALL SELECT 'raw_materials', row_number() OVER (), * FROM (DESCRIBE raw_materials)
    UNION ALL SELECT 'ingredients', row_number() OVER (), * FROM (DESCRIBE ingredients)
    UNION ALL SELECT 'flavours', row_number() OVER (), * FROM (DESCRIBE flavours)
    UNION ALL SELECT 'recipes', row_number() OVER (), * FROM (DESCRIBE recipes)
    UNION ALL SELECT 'sales_transactions', row_number() OVER (), * FROM (DESCRIBE sales_transactions)
)
SELECT source, place, column_name, if(column_name = 'quantity_liters', 'DOUBLE', column_type) AS column_type
FROM described
