SELECT table_name, rows_read, kept AS rows_written, rows_read - kept AS rows_dropped
FROM bronze_ingest
JOIN (
    SELECT 'store_sales', count(*) FROM silver_store_sales
    UNION ALL SELECT 'store_returns', count(*) FROM silver_store_returns
    UNION ALL SELECT 'catalog_sales', count(*) FROM silver_catalog_sales
    UNION ALL SELECT 'catalog_returns', count(*) FROM silver_catalog_returns
    UNION ALL SELECT 'web_sales', count(*) FROM silver_web_sales
    UNION ALL SELECT 'web_returns', count(*) FROM silver_web_returns
    UNION ALL SELECT 'item', count(*) FROM silver_item
    UNION ALL SELECT 'customer', count(*) FROM silver_customer
    UNION ALL SELECT 'customer_address', count(*) FROM silver_customer_address
    UNION ALL SELECT 'date_dim', count(*) FROM silver_date_dim
    UNION ALL SELECT 'store', count(*) FROM silver_store
    UNION ALL SELECT 'call_center', count(*) FROM silver_call_center
    UNION ALL SELECT 'catalog_page', count(*) FROM silver_catalog_page
    UNION ALL SELECT 'customer_demographics', count(*) FROM silver_customer_demographics
    UNION ALL SELECT 'household_demographics', count(*) FROM silver_household_demographics
    UNION ALL SELECT 'income_band', count(*) FROM silver_income_band
    UNION ALL SELECT 'reason', count(*) FROM silver_reason
    UNION ALL SELECT 'ship_mode', count(*) FROM silver_ship_mode
    UNION ALL SELECT 'warehouse', count(*) FROM silver_warehouse
    UNION ALL SELECT 'web_page', count(*) FROM silver_web_page
    UNION ALL SELECT 'web_site', count(*) FROM silver_web_site
) AS cleansed(table_name, kept) USING (table_name)
