SELECT w_warehouse_sk, w_warehouse_name, w_city, w_state, w_country
FROM bronze_small_dims
WHERE dim_name = 'warehouse' AND w_warehouse_sk IS NOT NULL
