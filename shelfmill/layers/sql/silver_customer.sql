SELECT c_customer_sk, c_customer_id, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk,
       c_first_shipto_date_sk, c_first_sales_date_sk, c_last_review_date AS c_last_review_date_sk,
       c_salutation, c_first_name, c_last_name, c_preferred_cust_flag,
       CASE WHEN c_birth_year::INTEGER BETWEEN 1000 AND 9999
            THEN try(make_date(c_birth_year::INTEGER, c_birth_month::INTEGER, c_birth_day::INTEGER))
       END AS dob,
       c_birth_country, c_login, c_email_address
FROM bronze_customer_dim
WHERE COLUMNS('_sk$') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c_customer_sk, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk,
                 c_first_shipto_date_sk, c_first_sales_date_sk
    ORDER BY c_customer_id DESC, c_last_review_date_sk DESC, c_salutation DESC,
             c_first_name DESC, c_last_name DESC, c_preferred_cust_flag DESC, dob DESC,
             c_birth_country DESC, c_login DESC, c_email_address DESC
) = 1
