-- Every record of a source with its typed fields as text by column name, and why it is rejected, if it is.
WITH cells AS (
    SELECT record.file_name, record.line_number, record.source, record.line, loadable,
           len(record.fields) = len(header.fields) AS complete, place, column_name, column_type,
           nullif(record.fields[list_position(header.fields, column_name)], '') AS text
    FROM landed_fields AS record
    JOIN csv_header_drift AS drift ON drift.file_name = record.file_name
    JOIN declared_columns AS declared ON declared.source = record.source
    LEFT JOIN landed_fields AS header ON header.file_name = record.file_name AND header.line_number = 1
    WHERE record.line_number > 1
), typed AS (
    SELECT *,
           CASE WHEN column_type = 'VARCHAR' THEN text
                WHEN column_type = 'BIGINT' AND text ~ '^-?\d+$' THEN try_cast(text AS BIGINT)::VARCHAR
                WHEN column_type = 'INTEGER' AND text ~ '^-?\d+$' THEN try_cast(text AS INT)::VARCHAR
                WHEN column_type = 'DOUBLE' AND text ~ '^-?\d+(\.\d+)?$' THEN text
                WHEN column_type != 'DATE' OR text LIKE '%0000%' THEN NULL
                WHEN source = 'customers'
                    THEN if(text ~ '^\d\d?/\d\d?/\d{4}$', try_strptime(text, '%d/%m/%Y'), NULL)::DATE::VARCHAR
                WHEN source IN ('providers', 'raw_materials')
                    THEN if(text ~ '^\d\d?/\d\d?/\d\d$',
                            try_strptime(text[:-3] || '20' || text[-2:], '%m/%d/%Y'), NULL)::DATE::VARCHAR
                WHEN text ~ '^\d{4}-\d\d-\d\d$' THEN try_cast(text AS DATE)::VARCHAR
           END AS value
    FROM cells
)
SELECT file_name, line_number, source, line, map(list(column_name), list(value)) AS cell,
       arg_min(column_name, place) FILTER (text IS NOT NULL AND value IS NULL) AS bad_column,
       CASE WHEN NOT loadable THEN 'bad_header'
            WHEN NOT complete THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
       END AS reason,
       count(*) - count(text) AS null_cells
FROM typed
GROUP BY file_name, line_number, source, line, loadable, complete
