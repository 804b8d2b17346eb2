WITH present(table_name, row_count, column_name, present_count) AS (
    SELECT 'web_sales', * FROM (UNPIVOT (
        SELECT count(*) AS n, count(COLUMNS('(quantity|cost|price|amt|tax|paid|ship|profit)$'))
        FROM bronze_web_sales
    ) ON * EXCLUDE (n))
    UNION ALL
    SELECT 'web_returns', * FROM (UNPIVOT (
        SELECT count(*) AS n, count(COLUMNS('(quantity|cost|amt|tax|fee|cash|charge|credit|loss)$'))
        FROM bronze_web_returns
    ) ON * EXCLUDE (n))
    UNION ALL
    SELECT 'item', * FROM (UNPIVOT (
        SELECT count(*) AS n, count(COLUMNS('(size|units|date)$'))
        FROM bronze_item
    ) ON * EXCLUDE (n))
    UNION ALL
    SELECT 'store', * FROM (UNPIVOT (
        SELECT count(*) AS n, count(COLUMNS('s_zip'))
        FROM bronze_store
    ) ON * EXCLUDE (n))
    UNION ALL
    SELECT 'date_dim', * FROM (UNPIVOT (
        SELECT count(*) AS n, count(COLUMNS('d_date$'))
        FROM bronze_date_dim
    ) ON * EXCLUDE (n))
), readable(column_name, readable_count) AS (
    SELECT * FROM (UNPIVOT (
        SELECT count(COLUMNS('(quantity|cost|price|amt|tax|paid|ship|profit)$'))
        FROM typed_web_sales
    ) ON *)
    UNION ALL
    SELECT * FROM (UNPIVOT (
        SELECT count(COLUMNS('(quantity|cost|amt|tax|fee|cash|charge|credit|loss)$'))
        FROM typed_web_returns
    ) ON *)
    UNION ALL
    SELECT * FROM (UNPIVOT (
        SELECT count(COLUMNS('(size|units|date)$'))
        FROM typed_item
    ) ON *)
    UNION ALL
    SELECT * FROM (UNPIVOT (
        SELECT count(COLUMNS('s_zip'))
        FROM typed_store
    ) ON *)
    UNION ALL
    SELECT * FROM (UNPIVOT (
        SELECT count(COLUMNS('d_date$'))
        FROM typed_date_dim
    ) ON *)
)
SELECT table_name, column_name, row_count - present_count AS missing_count,
       present_count - readable_count AS unreadable_count, readable_count
FROM present
JOIN readable USING (column_name)
