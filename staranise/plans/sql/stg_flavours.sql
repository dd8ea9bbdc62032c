SELECT flavour_id, trim(name) AS flavour_name, trim(description) AS flavour_description,
       generation_date, batch_number
FROM flavours
