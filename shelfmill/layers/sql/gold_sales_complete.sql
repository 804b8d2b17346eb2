SELECT sale.*, d_date AS sold_date, i_item_id, i_product_name, i_brand, i_class, i_category,
       c_customer_id, c_first_name, c_last_name, cd_gender, cd_marital_status, cd_education_status,
       ib_lower_bound, ib_upper_bound, ca_state, ca_country, s_store_name, s_state,
       sr_returned_date_sk, sr_return_quantity, sr_return_amt, sr_net_loss
FROM silver_store_sales sale
LEFT JOIN silver_date_dim ON d_date_sk = ss_sold_date_sk
LEFT JOIN silver_item_current ON i_item_sk = ss_item_sk
LEFT JOIN (
    SELECT DISTINCT ON (c_customer_sk) * FROM (
        SELECT COLUMNS('_sk$'), load_date,
               nullif(regexp_replace(COLUMNS('.*(_id|_name|_salutation|_review_date)$')::VARCHAR,
                   '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS "\0"
        FROM customer_dim
        WHERE COLUMNS('_sk$') IS NOT NULL
    )
    ORDER BY c_first_sales_date_sk DESC, c_first_shipto_date_sk DESC, load_date DESC,
             c_current_addr_sk DESC, c_current_hdemo_sk DESC, c_current_cdemo_sk DESC,
             c_customer_id DESC, c_last_review_date DESC, c_salutation DESC,
             c_first_name DESC, c_last_name DESC
) ON c_customer_sk::VARCHAR = ss_customer_sk
LEFT JOIN (
    SELECT DISTINCT ON (cd_demo_sk) * FROM silver_customer_demographics
    ORDER BY cd_gender DESC, cd_marital_status DESC, cd_education_status DESC
) ON cd_demo_sk = ss_cdemo_sk
LEFT JOIN (
    SELECT DISTINCT ON (hd_demo_sk) * FROM silver_household_demographics
    JOIN silver_income_band ON ib_income_band_sk = hd_income_band_sk
    ORDER BY ib_lower_bound DESC, ib_upper_bound DESC
) ON hd_demo_sk = ss_hdemo_sk
LEFT JOIN (
    SELECT DISTINCT ON (ca_address_sk) * FROM silver_customer_address
    ORDER BY ca_state DESC, ca_country DESC
) ON ca_address_sk = ss_addr_sk
LEFT JOIN (
    SELECT DISTINCT ON (s_store_sk) * FROM silver_store ORDER BY s_store_name DESC, s_state DESC
) ON s_store_sk = ss_store_sk
LEFT JOIN (
    SELECT sr_ticket_number, sr_item_sk,
           min(sr_returned_date_sk::BIGINT)::VARCHAR AS sr_returned_date_sk,
           sum(sr_return_quantity)::BIGINT AS sr_return_quantity,
           sum(sr_return_amt)::DECIMAL(28, 2) AS sr_return_amt,
           sum(sr_net_loss)::DECIMAL(28, 2) AS sr_net_loss
    FROM silver_store_returns
    GROUP BY ALL
) ON sr_ticket_number = ss_ticket_number AND sr_item_sk = ss_item_sk
