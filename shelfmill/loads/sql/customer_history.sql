WITH nightly AS (
    SELECT c_customer_sk, load_date::DATE AS valid_from, c_current_cdemo_sk, c_current_hdemo_sk,
           c_current_addr_sk, c_first_name, c_last_name, c_email_address
    FROM bronze_customer_dim
    WHERE COLUMNS('_sk$') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY c_customer_sk, load_date
        ORDER BY c_current_addr_sk::BIGINT DESC, c_email_address DESC, c_last_name DESC,
                 c_current_cdemo_sk DESC, c_current_hdemo_sk DESC, c_first_name DESC
    ) = 1
), compared AS (
    SELECT now.*, if(was.valid_from IS NULL, NULL, concat_ws(',',
        if(now.c_current_cdemo_sk != was.c_current_cdemo_sk, 'c_current_cdemo_sk', NULL),
        if(now.c_current_hdemo_sk != was.c_current_hdemo_sk, 'c_current_hdemo_sk', NULL),
        if(now.c_current_addr_sk != was.c_current_addr_sk, 'c_current_addr_sk', NULL),
        if(now.c_first_name IS DISTINCT FROM was.c_first_name, 'c_first_name', NULL),
        if(now.c_last_name IS DISTINCT FROM was.c_last_name, 'c_last_name', NULL),
        if(now.c_email_address IS DISTINCT FROM was.c_email_address, 'c_email_address', NULL)
    )) AS changed_columns
    FROM nightly now
    ASOF LEFT JOIN nightly was
        ON now.c_customer_sk = was.c_customer_sk AND now.valid_from > was.valid_from
)
SELECT c_customer_sk, (row_number() OVER in_time)::INTEGER AS version_no, valid_from,
       lead(valid_from) OVER in_time - 1 AS valid_to, * EXCLUDE (c_customer_sk, valid_from)
FROM compared
WHERE changed_columns IS DISTINCT FROM ''
WINDOW in_time AS (PARTITION BY c_customer_sk ORDER BY valid_from)
