SELECT channel, stage, line_count, coalesce(total, 0)::DECIMAL(28, 2) AS net_paid
FROM (
    SELECT 'store', 'raw', count(*), sum(ss_net_paid) FROM store_sales
    UNION ALL SELECT 'store', 'silver', count(*), sum(ss_net_paid) FROM silver_store_sales
    UNION ALL SELECT 'store', 'matched', count(*), sum(ss_net_paid) FROM silver_store_sales line
    WHERE to_json(line) IN (SELECT to_json(g) FROM (SELECT COLUMNS('^ss_') FROM gold_sales) g)
    UNION ALL SELECT 'store', 'gold', count(*), sum(ss_net_paid) FROM gold_sales
    UNION ALL SELECT 'catalog', 'raw', count(*), sum(cs_net_paid) FROM catalog_sales
    UNION ALL SELECT 'catalog', 'silver', count(*), sum(cs_net_paid) FROM silver_catalog_sales
    UNION ALL SELECT 'catalog', 'matched', count(*), sum(cs_net_paid) FROM silver_catalog_sales line
    WHERE to_json(line) IN (
        SELECT to_json(g) FROM (SELECT COLUMNS('^cs_') FROM gold_sales_catalog) g)
    UNION ALL SELECT 'catalog', 'gold', count(*), sum(cs_net_paid) FROM gold_sales_catalog
    UNION ALL SELECT 'web', 'raw', count(*), sum(ws_net_paid) FROM typed_web_sales
    UNION ALL SELECT 'web', 'silver', count(*), sum(ws_net_paid) FROM silver_web_sales
    UNION ALL SELECT 'web', 'matched', count(*), sum(ws_net_paid) FROM silver_web_sales line
    WHERE to_json(line) IN (SELECT to_json(g) FROM (SELECT COLUMNS('^ws_') FROM gold_sales_web) g)
    UNION ALL SELECT 'web', 'gold', count(*), sum(ws_net_paid) FROM gold_sales_web
) AS stages(channel, stage, line_count, total)
