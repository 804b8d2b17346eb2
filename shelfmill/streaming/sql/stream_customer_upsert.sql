SELECT c_customer_sk, c_current_addr_sk, c_last_name, c_email_address, load_date::DATE AS load_date
FROM bronze_customer_dim
WHERE COLUMNS('_sk$') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c_customer_sk
    ORDER BY load_date DESC, c_current_addr_sk::BIGINT DESC, c_email_address DESC, c_last_name DESC
) = 1
