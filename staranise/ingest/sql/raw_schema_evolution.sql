WITH headers AS (
    SELECT file_name, source, fields AS names FROM landed_fields WHERE line_number = 1
), kept AS (
    SELECT record.source, names, fields
    FROM landed_records AS record
    JOIN landed_fields USING (file_name, line_number)
    JOIN headers USING (file_name)
    WHERE list_unique(names) = len(names) AND len(fields) = len(names) AND bad_column IS NULL
), named AS (
    SELECT source, column_name, bool_or(declared) AS declared, count(DISTINCT file_name) AS file_count
    FROM (
        SELECT source, column_name, true AS declared, NULL AS file_name FROM declared_columns
        UNION ALL SELECT source, unnest(names), false, file_name FROM headers
    )
    WHERE column_name != '' AND source IN (SELECT source FROM csv_header_drift)
    GROUP BY ALL
)
SELECT source, column_name, declared, file_count, count(fields) AS row_count,
       count(nullif(fields[list_position(names, column_name)], '')) AS filled_values
FROM named
LEFT JOIN kept USING (source)
GROUP BY ALL
