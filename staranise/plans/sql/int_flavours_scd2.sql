WITH sides AS (
    SELECT flavour_id, first_value(flavour_name) OVER in_time AS flavour_name, flavour_description,
           generation_date AS valid_from, lead(generation_date) OVER in_time AS next_date, batch_number,
           count(DISTINCT flavour_description) OVER flavour = 2 AS changed
    FROM flavour_batch_rows
    WHERE batch_number IN (1, 2)
    WINDOW flavour AS (PARTITION BY flavour_id), in_time AS (PARTITION BY flavour_id ORDER BY batch_number)
    QUALIFY count(*) OVER flavour = 2
)
SELECT md5(format('{}|{}|{}', flavour_id, valid_from, batch_number)) AS flavour_scd_key,
       flavour_id, flavour_name, flavour_description, valid_from,
       if(changed, next_date, NULL) AS valid_to,
       batch_number = 2 OR NOT changed AS is_current,
       batch_number AS source_batch_number
FROM sides
WHERE batch_number = 1 OR changed
