SELECT table_name, load_date, load_date - d_date AS delay
FROM (
    SELECT 'store_sales', ss_sold_date_sk, load_date FROM store_sales
    UNION ALL SELECT 'catalog_sales', cs_sold_date_sk, load_date FROM catalog_sales
    UNION ALL SELECT 'web_sales', ws_sold_date_sk, load_date FROM web_sales
    UNION ALL SELECT 'store_returns', sr_returned_date_sk, load_date FROM store_returns
    UNION ALL SELECT 'catalog_returns', cr_returned_date_sk, load_date FROM catalog_returns
    UNION ALL SELECT 'web_returns', wr_returned_date_sk, load_date FROM web_returns
) AS lines(table_name, date_key, load_date)
LEFT JOIN silver_date_dim ON d_date_sk = date_key::VARCHAR
