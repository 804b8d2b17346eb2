WITH RECURSIVE handles AS (
    SELECT DISTINCT c_customer_sk::BIGINT AS customer_sk, kind,
           translate(handle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle
    FROM bronze_customer_dim UNPIVOT (handle FOR kind IN (c_email_address, c_login))
    WHERE c_customer_sk IS NOT NULL
), reached(customer_sk, other_sk) AS (
    SELECT c_customer_sk, c_customer_sk FROM customer_dim WHERE c_customer_sk IS NOT NULL
    UNION
    SELECT reached.customer_sk, sharing.customer_sk
    FROM reached
    JOIN handles own ON own.customer_sk = other_sk
    JOIN handles sharing USING (kind, handle)
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_sk, min(other_sk) AS cluster_id FROM reached GROUP BY ALL)
