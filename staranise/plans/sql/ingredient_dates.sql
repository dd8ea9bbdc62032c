-- Every distinct date text of the ingredients, with the format that it looks like and the day that it names.
WITH texts AS (
    SELECT DISTINCT generation_date AS date_text, regexp_replace(generation_date, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare
    FROM ingredients
), shaped AS (
    SELECT *,
           CASE WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') AND bare NOT LIKE '%0000' THEN 'slash_year4'
                WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d\d') THEN 'slash_year2'
                WHEN regexp_full_match(bare, '\d\d?-[A-Za-z]{3}-\d\d') THEN 'month_name'
           END AS shape
    FROM texts
)
SELECT date_text, shape,
       CASE shape WHEN 'slash_year4' THEN try_strptime(bare, '%m/%d/%Y')
                  WHEN 'slash_year2' THEN try_strptime(bare, '%m/%d/%y')
                  WHEN 'month_name' THEN try_strptime(bare, '%d-%b-%y')
       END::DATE AS parsed
FROM shaped
