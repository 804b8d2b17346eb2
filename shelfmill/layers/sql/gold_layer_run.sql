SELECT dataset, fact_rows, rows_written, coalesce(total, 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'sales', (SELECT count(*) FROM silver_store_sales),
           count(*), sum(ss_net_paid) FROM gold_sales
    UNION ALL
    SELECT 'returns', (SELECT count(*) FROM silver_store_returns),
           count(*), sum(sr_return_amt) FROM gold_returns
    UNION ALL
    SELECT 'sales_web', (SELECT count(*) FROM silver_web_sales),
           count(*), sum(ws_net_paid) FROM gold_sales_web
    UNION ALL
    SELECT 'returns_web', (SELECT count(*) FROM silver_web_returns),
           count(*), sum(wr_return_amt) FROM gold_returns_web
    UNION ALL
    SELECT 'sales_catalog', (SELECT count(*) FROM silver_catalog_sales),
           count(*), sum(cs_net_paid) FROM gold_sales_catalog
    UNION ALL
    SELECT 'returns_catalog', (SELECT count(*) FROM silver_catalog_returns),
           count(*), sum(cr_return_amount) FROM gold_returns_catalog
) AS extracts(dataset, fact_rows, rows_written, total)
