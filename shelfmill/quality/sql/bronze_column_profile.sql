SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length
FROM (
    SELECT 'store_sales', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM store_sales
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'store_returns', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM store_returns
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'catalog_sales', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM catalog_sales
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'catalog_returns', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM catalog_returns
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'web_sales', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM bronze_web_sales
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'web_returns', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM bronze_web_returns
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'item', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM bronze_item
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM bronze_customer_dim
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer_address', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM bronze_customer_address
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'date_dim', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM bronze_date_dim
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'store', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM bronze_store
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'call_center', * FROM (
        SELECT COLUMNS('^cc_')::VARCHAR FROM bronze_small_dims WHERE dim_name = 'call_center'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'catalog_page', * FROM (
        SELECT COLUMNS('^cp_')::VARCHAR FROM bronze_small_dims WHERE dim_name = 'catalog_page'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer_demographics', * FROM (
        SELECT COLUMNS('^cd_')::VARCHAR FROM bronze_small_dims
        WHERE dim_name = 'customer_demographics'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'household_demographics', * FROM (
        SELECT COLUMNS('^hd_')::VARCHAR FROM bronze_small_dims
        WHERE dim_name = 'household_demographics'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'income_band', * FROM (
        SELECT COLUMNS('^ib_')::VARCHAR FROM bronze_small_dims WHERE dim_name = 'income_band'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'reason', * FROM (
        SELECT COLUMNS('^r_')::VARCHAR FROM bronze_small_dims WHERE dim_name = 'reason'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'ship_mode', * FROM (
        SELECT COLUMNS('^sm_')::VARCHAR FROM bronze_small_dims WHERE dim_name = 'ship_mode'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'warehouse', * FROM (
        SELECT COLUMNS('^w_')::VARCHAR FROM bronze_small_dims WHERE dim_name = 'warehouse'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'web_page', * FROM (
        SELECT COLUMNS('^wp_')::VARCHAR FROM bronze_small_dims WHERE dim_name = 'web_page'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'web_site', * FROM (
        SELECT COLUMNS('^web_')::VARCHAR FROM bronze_small_dims WHERE dim_name = 'web_site'
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
) AS cells(table_name, column_name, value)
GROUP BY ALL
