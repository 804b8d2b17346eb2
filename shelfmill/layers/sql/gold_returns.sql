SELECT returned.*, d_date AS returned_date, i_item_id, i_product_name, i_brand, i_class, i_category,
       c_customer_id, c_first_name, c_last_name, cd_gender, cd_marital_status, cd_education_status,
       hd_income_band_sk, ca_state, ca_country, s_store_name, s_state, r_reason_desc,
       ss_sold_date_sk, ss_quantity, ss_sales_price, ss_net_paid
FROM silver_store_returns returned
JOIN silver_date_dim ON d_date_sk = sr_returned_date_sk
JOIN silver_item ON i_item_sk = sr_item_sk
JOIN silver_customer ON c_customer_sk = sr_customer_sk
JOIN silver_customer_demographics ON cd_demo_sk = sr_cdemo_sk
JOIN silver_household_demographics ON hd_demo_sk = sr_hdemo_sk
JOIN silver_customer_address ON ca_address_sk = sr_addr_sk
JOIN silver_store ON s_store_sk = sr_store_sk
JOIN silver_reason ON r_reason_sk = sr_reason_sk
LEFT JOIN silver_store_sales ON ss_ticket_number = sr_ticket_number AND ss_item_sk = sr_item_sk
