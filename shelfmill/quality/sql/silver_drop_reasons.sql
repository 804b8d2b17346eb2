WITH null_keys(table_name, column_name, missing) AS (
    SELECT 'customer', * FROM (UNPIVOT (SELECT COLUMNS('_sk$') IS NULL FROM customer_dim) ON *)
    UNION ALL
    SELECT 'item', * FROM (
        UNPIVOT (SELECT COLUMNS('(item_sk|category_id|manufact_id|manager_id)$') IS NULL FROM item)
        ON *
    )
    UNION ALL
    SELECT 'customer_address', 'ca_address_sk', ca_address_sk IS NULL FROM customer_address
    UNION ALL SELECT 'date_dim', 'd_date_sk', d_date_sk IS NULL FROM date_dim
    UNION ALL SELECT 'store', 's_store_sk', s_store_sk IS NULL FROM store
    UNION ALL
    SELECT * FROM (
        UNPIVOT (SELECT dim_name, COLUMNS('_sk$') IS NULL FROM small_dims) ON * EXCLUDE (dim_name)
    )
    WHERE dim_name || '.' || name IN (
        'call_center.cc_call_center_sk', 'catalog_page.cp_catalog_page_sk',
        'customer_demographics.cd_demo_sk', 'household_demographics.hd_demo_sk',
        'income_band.ib_income_band_sk', 'reason.r_reason_sk', 'ship_mode.sm_ship_mode_sk',
        'warehouse.w_warehouse_sk', 'web_page.wp_web_page_sk', 'web_site.web_site_sk',
        'household_demographics.hd_income_band_sk'
    )
), faults(table_name, rule_name, column_name) AS (
    SELECT table_name, 'null_key', column_name FROM null_keys WHERE missing
    UNION ALL
    SELECT table_name, if(regexp_matches(name, '(_sk|_number)$'), 'null_key', 'negative'), name
    FROM (SELECT table_name, unnest(split(failed_columns, ',')) AS name FROM silver_quarantine)
    UNION ALL
    SELECT 'item', 'negative', name
    FROM (UNPIVOT (SELECT COLUMNS('(price|cost|size|units)$') < 0 FROM typed_item) ON *)
    WHERE value
    UNION ALL
    SELECT 'item', 'bad_order', 'i_rec_end_date'
    FROM typed_item
    WHERE (i_rec_start_date <= i_rec_end_date) IS NOT TRUE
    UNION ALL
    SELECT dim_name, 'bad_order', 'ib_upper_bound'
    FROM small_dims
    WHERE dim_name = 'income_band' AND (ib_lower_bound < ib_upper_bound) IS NOT TRUE
    UNION ALL
    SELECT 'customer', 'duplicate', 'c_customer_sk'
    FROM customer_dim
    WHERE COLUMNS('_sk$') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY c_customer_sk, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk,
                     c_first_shipto_date_sk, c_first_sales_date_sk
    ) > 1
)
SELECT table_name, rule_name, column_name, count(*) AS row_count
FROM faults
GROUP BY ALL
