SELECT *
FROM typed_store
WHERE s_store_sk IS NOT NULL
