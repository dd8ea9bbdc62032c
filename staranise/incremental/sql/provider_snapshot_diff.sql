WITH kept AS (
    SELECT DISTINCT ON (provider_id, batch_number) *
    FROM stg_providers
    ORDER BY generation_date DESC, provider_name DESC, provider_city DESC, provider_country DESC
), steps AS (
    SELECT lag(batch_number) OVER (ORDER BY batch_number) AS earlier, batch_number AS later
    FROM (SELECT DISTINCT batch_number FROM providers)
    QUALIFY earlier IS NOT NULL
)
SELECT provider_id, later AS batch_number,
       CASE WHEN a.batch_number IS NULL THEN 'added' WHEN b.batch_number IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       a.provider_name AS old_name, b.provider_name AS new_name,
       a.provider_city AS old_city, b.provider_city AS new_city,
       a.provider_country AS old_country, b.provider_country AS new_country
FROM (SELECT * FROM kept JOIN steps ON batch_number = earlier) AS a
FULL JOIN (SELECT * FROM kept JOIN steps ON batch_number = later) AS b USING (provider_id, later)
WHERE change_type != 'changed' OR old_name IS DISTINCT FROM new_name OR old_city IS DISTINCT FROM new_city
      OR old_country IS DISTINCT FROM new_country
