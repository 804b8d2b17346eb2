SELECT sm_ship_mode_sk, sm_ship_mode_id, sm_type, sm_code, sm_carrier, sm_contract
FROM bronze_small_dims
WHERE dim_name = 'ship_mode' AND sm_ship_mode_sk IS NOT NULL
