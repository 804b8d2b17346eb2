SELECT * EXCLUDE (faults), array_to_string(faults, ',') AS failed_columns
FROM (
    SELECT 'store_sales', ss_ticket_number, ss_item_sk, load_date, faults
    FROM checked_store_sales
    UNION ALL
    SELECT 'store_returns', sr_ticket_number, sr_item_sk, load_date, faults
    FROM checked_store_returns
    UNION ALL
    SELECT 'catalog_sales', cs_order_number, cs_item_sk, load_date, faults
    FROM checked_catalog_sales
    UNION ALL
    SELECT 'catalog_returns', cr_order_number, cr_item_sk, load_date, faults
    FROM checked_catalog_returns
    UNION ALL
    SELECT 'web_sales', ws_order_number, ws_item_sk, load_date, faults
    FROM checked_web_sales
    UNION ALL
    SELECT 'web_returns', wr_order_number, wr_item_sk, load_date, faults
    FROM checked_web_returns
) AS lines(table_name, order_number, item_sk, load_date, faults)
WHERE len(faults) > 0
