WITH starts AS (
    SELECT *
    FROM flavour_batch_rows
    WINDOW snapshots AS (PARTITION BY flavour_id ORDER BY batch_number)
    QUALIFY row_number() OVER snapshots = 1
            OR flavour_description IS DISTINCT FROM lag(flavour_description) OVER snapshots
)
SELECT md5(format('{}|{}|{}', flavour_id, generation_date, batch_number)) AS flavour_scd_key, flavour_id,
       first_value(flavour_name) OVER versions AS flavour_name, flavour_description,
       generation_date AS valid_from, lead(generation_date) OVER versions AS valid_to,
       lead(batch_number) OVER versions IS NULL AS is_current, batch_number AS source_batch_number
FROM starts
WINDOW versions AS (PARTITION BY flavour_id ORDER BY batch_number)
