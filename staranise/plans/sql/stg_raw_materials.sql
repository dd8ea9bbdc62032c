SELECT raw_material_id, trim(name) AS raw_material_name, generation_date, batch_number
FROM raw_materials
