SELECT * EXCLUDE (generation_date, batch_number) FROM stg_raw_materials
