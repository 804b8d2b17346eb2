SELECT table_name, column_count, rows_read, rows_read AS rows_written,
       CASE WHEN rows_read > 1000000 THEN 5 WHEN rows_read > 200000 THEN 3 ELSE 1 END AS file_tier
FROM (
    SELECT 'store_sales', 24, count(*) FROM store_sales
    UNION ALL SELECT 'store_returns', 21, count(*) FROM store_returns
    UNION ALL SELECT 'catalog_sales', 35, count(*) FROM catalog_sales
    UNION ALL SELECT 'catalog_returns', 28, count(*) FROM catalog_returns
    UNION ALL SELECT 'web_sales', 35, count(*) FROM web_sales
    UNION ALL SELECT 'web_returns', 25, count(*) FROM web_returns
    UNION ALL SELECT 'item', 22, count(*) FROM item
    UNION ALL SELECT 'customer', 19, count(*) FROM customer_dim
    UNION ALL SELECT 'customer_address', 7, count(*) FROM customer_address
    UNION ALL SELECT 'date_dim', 3, count(*) FROM date_dim
    UNION ALL SELECT 'store', 8, count(*) FROM store
    UNION ALL
    SELECT name, width, count(dim_name)
    FROM (VALUES ('call_center', 7), ('catalog_page', 5), ('customer_demographics', 7),
                 ('household_demographics', 3), ('income_band', 3), ('reason', 3),
                 ('ship_mode', 6), ('warehouse', 6), ('web_page', 5), ('web_site', 6))
        AS dims(name, width)
    LEFT JOIN small_dims ON dim_name = name
    GROUP BY name, width
) AS sources(table_name, column_count, rows_read)
