SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT content) AS variant_count
FROM (
    SELECT 'store_sales', ss_ticket_number || '/' || ss_item_sk, to_json(t)
              FROM silver_store_sales t
    UNION ALL SELECT 'store_returns', sr_ticket_number || '/' || sr_item_sk, to_json(t)
              FROM silver_store_returns t
    UNION ALL SELECT 'catalog_sales', cs_order_number || '/' || cs_item_sk, to_json(t)
              FROM silver_catalog_sales t
    UNION ALL SELECT 'catalog_returns', cr_order_number || '/' || cr_item_sk, to_json(t)
              FROM silver_catalog_returns t
    UNION ALL SELECT 'web_sales', ws_order_number || '/' || ws_item_sk, to_json(t)
              FROM silver_web_sales t
    UNION ALL SELECT 'web_returns', wr_order_number || '/' || wr_item_sk, to_json(t)
              FROM silver_web_returns t
    UNION ALL SELECT 'date_dim', d_date_sk, to_json(t) FROM silver_date_dim t
    UNION ALL SELECT 'item', i_item_sk, to_json(t) FROM silver_item t
    UNION ALL SELECT 'customer', c_customer_sk, to_json(t) FROM silver_customer t
    UNION ALL SELECT 'customer_address', ca_address_sk, to_json(t) FROM silver_customer_address t
    UNION ALL SELECT 'store', s_store_sk, to_json(t) FROM silver_store t
    UNION ALL SELECT 'customer_demographics', cd_demo_sk, to_json(t)
              FROM silver_customer_demographics t
    UNION ALL SELECT 'household_demographics', hd_demo_sk, to_json(t)
              FROM silver_household_demographics t
    UNION ALL SELECT 'call_center', cc_call_center_sk, to_json(t) FROM silver_call_center t
    UNION ALL SELECT 'catalog_page', cp_catalog_page_sk, to_json(t) FROM silver_catalog_page t
    UNION ALL SELECT 'reason', r_reason_sk, to_json(t) FROM silver_reason t
    UNION ALL SELECT 'ship_mode', sm_ship_mode_sk, to_json(t) FROM silver_ship_mode t
    UNION ALL SELECT 'warehouse', w_warehouse_sk, to_json(t) FROM silver_warehouse t
    UNION ALL SELECT 'web_page', wp_web_page_sk, to_json(t) FROM silver_web_page t
    UNION ALL SELECT 'web_site', web_site_sk, to_json(t) FROM silver_web_site t
    UNION ALL SELECT 'income_band', ib_income_band_sk, to_json(t) FROM silver_income_band t
) AS keyed(table_name, key_text, content)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
