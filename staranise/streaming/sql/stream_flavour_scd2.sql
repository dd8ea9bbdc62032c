SELECT * FROM flavour_scd2_all_batches
