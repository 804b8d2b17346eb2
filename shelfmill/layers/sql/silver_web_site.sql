SELECT web_site_sk, web_site_id, web_name, web_city, web_state, web_country
FROM bronze_small_dims
WHERE dim_name = 'web_site' AND web_site_sk IS NOT NULL
