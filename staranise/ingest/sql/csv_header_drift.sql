WITH delivered AS (
    SELECT file_name, split_part(file_name, '/', 1) AS source,
           count(*) FILTER (line_number > 1 AND line != '') AS record_count
    FROM landing_lines
    GROUP BY ALL
), headers AS (
    SELECT delivered.*, declared, coalesce(fields, []) AS names
    FROM delivered
    JOIN (SELECT source, list(column_name ORDER BY place) AS declared FROM declared_columns GROUP BY ALL)
        USING (source)
    LEFT JOIN (SELECT file_name, fields FROM landed_fields WHERE line_number = 1) USING (file_name)
), compared AS (
    SELECT file_name, source, record_count,
           list_sort([name FOR name IN declared IF name NOT IN names]) AS missing_columns,
           list_sort(list_distinct([name FOR name IN names IF name NOT IN declared])) AS extra_columns,
           list_sort([name FOR name IN declared IF len([other FOR other IN names IF other = name]) > 1])
               AS repeated_columns,
           [list_position(names, name) FOR name IN declared IF name IN names] AS places
    FROM headers
)
SELECT file_name, source, missing_columns, extra_columns, repeated_columns,
       places != list_sort(places) AS reordered, missing_columns = [] AND repeated_columns = [] AS loadable,
       record_count
FROM compared
