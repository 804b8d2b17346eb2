SELECT ib_income_band_sk::VARCHAR AS ib_income_band_sk, ib_lower_bound, ib_upper_bound
FROM small_dims
WHERE dim_name = 'income_band' AND ib_income_band_sk IS NOT NULL
  AND ib_lower_bound < ib_upper_bound
