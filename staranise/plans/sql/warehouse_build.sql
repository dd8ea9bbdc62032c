SELECT layer, table_name, row_count FROM warehouse_build_restart
