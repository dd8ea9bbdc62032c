WITH sources AS (
    SELECT source, count(DISTINCT file_name) AS file_count
    FROM declared_columns
    LEFT JOIN csv_header_drift USING (source)
    GROUP BY source
)
SELECT source, if(file_count > 0, 'loaded', 'missing') AS status, file_count,
       count(line) - count(reason) AS loaded_rows, count(reason) AS rejected_rows,
       coalesce(sum(null_cells) FILTER (reason IS NULL), 0)::BIGINT AS null_cells
FROM sources
LEFT JOIN landed_records USING (source)
GROUP BY source, file_count
