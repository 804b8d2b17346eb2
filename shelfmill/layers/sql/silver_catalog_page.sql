SELECT cp_catalog_page_sk, cp_catalog_page_id, cp_department, cp_catalog_number
FROM bronze_small_dims
WHERE dim_name = 'catalog_page' AND cp_catalog_page_sk IS NOT NULL
