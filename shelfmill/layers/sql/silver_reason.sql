SELECT r_reason_sk, r_reason_id, r_reason_desc
FROM bronze_small_dims
WHERE dim_name = 'reason' AND r_reason_sk IS NOT NULL
