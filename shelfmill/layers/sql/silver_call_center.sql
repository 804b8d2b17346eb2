SELECT cc_call_center_sk, cc_call_center_id, cc_name, cc_city, cc_state, cc_country
FROM bronze_small_dims
WHERE dim_name = 'call_center' AND cc_call_center_sk IS NOT NULL
