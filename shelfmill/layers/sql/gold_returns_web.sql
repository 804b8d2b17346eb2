SELECT returned.*, d_date AS returned_date,
       i_item_id, i_product_name, i_brand, i_class, i_category,
       refunded_c.c_customer_id AS refunded_c_customer_id,
       refunded_cd.cd_gender AS refunded_cd_gender,
       refunded_hd.hd_income_band_sk AS refunded_hd_income_band_sk,
       refunded_ca.ca_state AS refunded_ca_state,
       returning_c.c_customer_id AS returning_c_customer_id,
       returning_cd.cd_gender AS returning_cd_gender,
       returning_hd.hd_income_band_sk AS returning_hd_income_band_sk,
       returning_ca.ca_state AS returning_ca_state,
       wp_web_page_id, wp_type,
       r_reason_desc, ws_sold_date_sk, ws_quantity, ws_sales_price, ws_net_paid
FROM silver_web_returns returned
JOIN silver_date_dim ON d_date_sk = wr_returned_date_sk
JOIN silver_item ON i_item_sk = wr_item_sk
JOIN silver_reason ON r_reason_sk = wr_reason_sk
JOIN silver_web_page ON wp_web_page_sk = wr_web_page_sk
LEFT JOIN silver_customer refunded_c ON refunded_c.c_customer_sk = wr_refunded_customer_sk
JOIN silver_customer_demographics refunded_cd ON refunded_cd.cd_demo_sk = wr_refunded_cdemo_sk
JOIN silver_household_demographics refunded_hd ON refunded_hd.hd_demo_sk = wr_refunded_hdemo_sk
JOIN silver_customer_address refunded_ca ON refunded_ca.ca_address_sk = wr_refunded_addr_sk
LEFT JOIN silver_customer returning_c ON returning_c.c_customer_sk = wr_returning_customer_sk
LEFT JOIN silver_customer_demographics returning_cd
  ON returning_cd.cd_demo_sk = wr_returning_cdemo_sk
LEFT JOIN silver_household_demographics returning_hd
  ON returning_hd.hd_demo_sk = wr_returning_hdemo_sk
LEFT JOIN silver_customer_address returning_ca ON returning_ca.ca_address_sk = wr_returning_addr_sk
LEFT JOIN silver_web_sales ON ws_order_number = wr_order_number AND ws_item_sk = wr_item_sk
