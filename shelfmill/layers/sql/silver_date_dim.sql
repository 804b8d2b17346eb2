SELECT *
FROM typed_date_dim
WHERE d_date_sk IS NOT NULL
