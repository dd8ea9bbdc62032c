SELECT DISTINCT ON (flavour_id, batch_number) *
FROM stg_flavours
ORDER BY generation_date DESC, flavour_description DESC, flavour_name DESC
