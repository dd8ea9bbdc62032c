SELECT 'raw' AS layer, table_name[5:] AS table_name, row_count, 1 AS written_in_run FROM staging_layer_build
UNION ALL SELECT 'staging', table_name, row_count, 1 FROM staging_layer_build
UNION ALL SELECT 'intermediate', table_name, row_count, 2 FROM intermediate_layer_build
UNION ALL SELECT 'marts', table_name, row_count, 2 FROM marts_layer_build
