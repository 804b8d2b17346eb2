SELECT hd_demo_sk, hd_income_band_sk
FROM bronze_small_dims
WHERE dim_name = 'household_demographics'
  AND hd_demo_sk IS NOT NULL AND hd_income_band_sk IS NOT NULL
