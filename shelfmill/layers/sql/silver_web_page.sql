SELECT wp_web_page_sk, wp_web_page_id, wp_url, wp_type
FROM bronze_small_dims
WHERE dim_name = 'web_page' AND wp_web_page_sk IS NOT NULL
