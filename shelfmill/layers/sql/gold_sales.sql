SELECT sale.*, d_date AS sold_date, i_item_id, i_product_name, i_brand, i_class, i_category,
       c_customer_id, c_first_name, c_last_name, cd_gender, cd_marital_status, cd_education_status,
       ib_lower_bound, ib_upper_bound, ca_state, ca_country, s_store_name, s_state,
       sr_returned_date_sk, sr_return_quantity, sr_return_amt, sr_net_loss
FROM silver_store_sales sale
JOIN silver_date_dim ON d_date_sk = ss_sold_date_sk
JOIN silver_item ON i_item_sk = ss_item_sk
JOIN silver_customer ON c_customer_sk = ss_customer_sk
JOIN silver_customer_demographics ON cd_demo_sk = ss_cdemo_sk
JOIN silver_household_demographics ON hd_demo_sk = ss_hdemo_sk
JOIN silver_customer_address ON ca_address_sk = ss_addr_sk
JOIN silver_store ON s_store_sk = ss_store_sk
JOIN silver_income_band ON ib_income_band_sk = hd_income_band_sk
LEFT JOIN silver_store_returns ON sr_ticket_number = ss_ticket_number AND sr_item_sk = ss_item_sk
