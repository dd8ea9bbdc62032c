WITH cells (table_name, column_name, text) AS (
    SELECT 'customers', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM customers) ON COLUMNS(*))
    UNION ALL SELECT 'providers', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM providers) ON COLUMNS(*))
    UNION ALL SELECT 'raw_materials', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_materials) ON COLUMNS(*))
    UNION ALL SELECT 'ingredients', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ingredients) ON COLUMNS(*))
    UNION ALL SELECT 'flavours', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM flavours) ON COLUMNS(*))
    UNION ALL SELECT 'recipes', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM recipes) ON COLUMNS(*))
    UNION ALL SELECT 'sales_transactions', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM sales_transactions) ON COLUMNS(*))
), sizes AS (
    -- The batch number is never null, so it has a cell in every row.
    SELECT table_name AS source, count(*) AS size FROM cells WHERE column_name = 'batch_number' GROUP BY ALL
), typed AS (
    SELECT source, declared.column_name, coalesce(size, 0) AS row_count, text, column_type = 'VARCHAR' AS is_text,
           if(column_type IN ('BIGINT', 'INTEGER', 'DOUBLE'), try_cast(text AS DOUBLE), NULL) AS number,
           if(column_type = 'DATE', try_cast(text AS DATE), NULL) AS day
    FROM declared_columns AS declared
    LEFT JOIN sizes USING (source)
    LEFT JOIN cells ON table_name = source AND cells.column_name = declared.column_name
)
SELECT source AS table_name, column_name, row_count, row_count - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       if(is_text, count(*) FILTER (regexp_matches(text, '^\p{Zs}|\p{Zs}$')), NULL) AS padded_count,
       if(is_text, count(*) FILTER (regexp_full_match(text, '\p{Zs}*')), NULL) AS blank_count,
       min(number) AS min_number, max(number) AS max_number, min(day) AS min_date, max(day) AS max_date
FROM typed
GROUP BY source, column_name, row_count, is_text
