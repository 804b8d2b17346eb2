WITH used(table_name, column_name, key) AS (
    SELECT 'store_sales', * FROM (SELECT COLUMNS('_sk$')::BIGINT FROM silver_store_sales)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_returns', * FROM (SELECT COLUMNS('_sk$')::BIGINT FROM silver_store_returns)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'catalog_sales', * FROM (SELECT COLUMNS('_sk$')::BIGINT FROM silver_catalog_sales)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'catalog_returns', * FROM (SELECT COLUMNS('_sk$')::BIGINT FROM silver_catalog_returns)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'web_sales', * FROM (SELECT COLUMNS('_sk$')::BIGINT FROM silver_web_sales)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'web_returns', * FROM (SELECT COLUMNS('_sk$')::BIGINT FROM silver_web_returns)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
), delivered(target, key) AS (
    SELECT 'date', d_date_sk FROM date_dim
    UNION SELECT 'item', i_item_sk FROM item
    UNION SELECT 'customer', c_customer_sk FROM customer_dim
    UNION SELECT 'addr', ca_address_sk FROM customer_address
    UNION SELECT 'store', s_store_sk FROM store
    UNION SELECT 'cdemo', cd_demo_sk FROM small_dims WHERE dim_name = 'customer_demographics'
    UNION SELECT 'hdemo', hd_demo_sk FROM small_dims WHERE dim_name = 'household_demographics'
    UNION SELECT 'call_center', cc_call_center_sk FROM small_dims
              WHERE dim_name = 'call_center'
    UNION SELECT 'catalog_page', cp_catalog_page_sk FROM small_dims
              WHERE dim_name = 'catalog_page'
    UNION SELECT 'reason', r_reason_sk FROM small_dims WHERE dim_name = 'reason'
    UNION SELECT 'ship_mode', sm_ship_mode_sk FROM small_dims WHERE dim_name = 'ship_mode'
    UNION SELECT 'warehouse', w_warehouse_sk FROM small_dims WHERE dim_name = 'warehouse'
    UNION SELECT 'web_page', wp_web_page_sk FROM small_dims WHERE dim_name = 'web_page'
    UNION SELECT 'web_site', web_site_sk FROM small_dims WHERE dim_name = 'web_site'
), kept(target, key) AS (
    SELECT 'date', d_date_sk::BIGINT FROM silver_date_dim
    UNION SELECT 'item', i_item_sk::BIGINT FROM silver_item
    UNION SELECT 'customer', c_customer_sk::BIGINT FROM silver_customer
    UNION SELECT 'addr', ca_address_sk::BIGINT FROM silver_customer_address
    UNION SELECT 'store', s_store_sk::BIGINT FROM silver_store
    UNION SELECT 'cdemo', cd_demo_sk::BIGINT FROM silver_customer_demographics
    UNION SELECT 'hdemo', hd_demo_sk::BIGINT FROM silver_household_demographics
    UNION SELECT 'call_center', cc_call_center_sk::BIGINT FROM silver_call_center
    UNION SELECT 'catalog_page', cp_catalog_page_sk::BIGINT FROM silver_catalog_page
    UNION SELECT 'reason', r_reason_sk::BIGINT FROM silver_reason
    UNION SELECT 'ship_mode', sm_ship_mode_sk::BIGINT FROM silver_ship_mode
    UNION SELECT 'warehouse', w_warehouse_sk::BIGINT FROM silver_warehouse
    UNION SELECT 'web_page', wp_web_page_sk::BIGINT FROM silver_web_page
    UNION SELECT 'web_site', web_site_sk::BIGINT FROM silver_web_site
)
SELECT table_name, column_name,
       count(*) - count(used.key) AS null_count,
       count(kept.key) AS matched_count,
       count(delivered.key) - count(kept.key) AS cleansed_count,
       count(used.key) - count(delivered.key) AS unknown_count
FROM used
LEFT JOIN delivered
       ON delivered.key = used.key AND ends_with(column_name, delivered.target || '_sk')
LEFT JOIN kept ON kept.key = used.key AND ends_with(column_name, kept.target || '_sk')
WHERE NOT ends_with(column_name, 'promo_sk')
GROUP BY ALL
