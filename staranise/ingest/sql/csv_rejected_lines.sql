SELECT file_name, line_number, source, reason, if(reason = 'bad_value', bad_column, NULL) AS column_name, line
FROM landed_records
WHERE reason IS NOT NULL
