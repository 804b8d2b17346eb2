SELECT COLUMNS(*)::VARCHAR
FROM store_sales
