-- Every non-empty delivered line with its fields.
SELECT *, split_part(file_name, '/', 1) AS source,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields
FROM landing_lines
WHERE line != ''
