SELECT * EXCLUDE (source_batch_number) FROM int_flavours_scd2
