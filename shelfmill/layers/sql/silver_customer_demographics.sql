SELECT cd_demo_sk, cd_gender, cd_marital_status, cd_education_status, cd_purchase_estimate,
       cd_credit_rating
FROM bronze_small_dims
WHERE dim_name = 'customer_demographics' AND cd_demo_sk IS NOT NULL
