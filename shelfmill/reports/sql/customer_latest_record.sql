SELECT COLUMNS('_sk$')::VARCHAR, load_date, record_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY c_customer_sk) AS record_count
    FROM customer_dim
    WHERE COLUMNS('_sk$') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY c_customer_sk
        ORDER BY c_first_sales_date_sk DESC, c_first_shipto_date_sk DESC, load_date DESC,
                 c_current_addr_sk DESC, c_current_hdemo_sk DESC, c_current_cdemo_sk DESC
    ) = 1
)
