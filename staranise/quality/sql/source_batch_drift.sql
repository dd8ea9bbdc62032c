WITH records (source, batch_number, cells) AS (
    SELECT 'customers', batch_number, [UNPACK(COLUMNS(*)::VARCHAR)] FROM customers
    UNION ALL SELECT 'providers', batch_number, [UNPACK(COLUMNS(*)::VARCHAR)] FROM providers
    UNION ALL SELECT 'raw_materials', batch_number, [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_materials
    UNION ALL SELECT 'ingredients', batch_number, [UNPACK(COLUMNS(*)::VARCHAR)] FROM ingredients
    UNION ALL SELECT 'flavours', batch_number, [UNPACK(COLUMNS(*)::VARCHAR)] FROM flavours
    UNION ALL SELECT 'recipes', batch_number, [UNPACK(COLUMNS(*)::VARCHAR)] FROM recipes
    UNION ALL SELECT 'sales_transactions', batch_number, [UNPACK(COLUMNS(*)::VARCHAR)] FROM sales_transactions
), batches AS (
    SELECT source, batch_number, count(*) AS row_count,
           sum(len(cells) - list_count(cells)) / sum(len(cells)) AS null_share
    FROM records
    GROUP BY ALL
), compared AS (
    SELECT *, row_count / lag(row_count) OVER in_time - 1 AS row_change,
           null_share - lag(null_share) OVER in_time AS null_change
    FROM batches
    WINDOW in_time AS (PARTITION BY source ORDER BY batch_number)
)
SELECT *, coalesce(abs(row_change) > 0.5 OR abs(null_change) > 0.05, false) AS suspicious FROM compared
