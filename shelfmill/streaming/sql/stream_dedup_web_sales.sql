SELECT DISTINCT * FROM silver_web_sales
