WITH header_fields AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_position,
           unnest(fields) AS column_name
    FROM landed_fields
    WHERE line_number = 1
), cells AS (
    SELECT header.*, nullif(fields[column_position], '') AS text
    FROM header_fields AS header
    LEFT JOIN landed_fields AS record
        ON record.file_name = header.file_name AND len(fields) = width AND line_number > 1
)
SELECT file_name, column_position, column_name,
       CASE WHEN bool_and(text ~ '^-?\d{1,18}$') THEN 'bigint'
            WHEN bool_and(text ~ '^-?\d+(\.\d+)?$') THEN 'double'
            WHEN bool_or(text LIKE '%0000%') THEN 'string'
            WHEN bool_and(text ~ '^\d{4}-\d\d-\d\d$') AND count(try_cast(text AS DATE)) = count(text)
                THEN 'date_iso'
            WHEN bool_and(text ~ '^\d\d?/\d\d?/\d{4}$') AND count(try_strptime(text, '%d/%m/%Y')) = count(text)
                THEN 'date_day_first'
            WHEN bool_and(text ~ '^\d\d?/\d\d?/(\d\d){1,2}$')
                AND count(try_strptime(text, '%m/%d/%Y')) = count(text) THEN 'date_month_first'
            ELSE 'string'
       END AS inferred_type,
       count(text) AS filled_values
FROM cells
GROUP BY file_name, column_position, column_name
