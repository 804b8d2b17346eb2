SELECT 'bronze' AS layer, table_name, rows_read AS rows_in, rows_written AS rows_out
FROM bronze_ingest
UNION ALL SELECT 'silver', table_name, rows_read, rows_written FROM silver_layer_run
UNION ALL SELECT 'gold', dataset, fact_rows, rows_written FROM gold_layer_run
