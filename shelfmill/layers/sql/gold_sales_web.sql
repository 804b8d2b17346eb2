SELECT sale.*, sold.d_date AS sold_date, shipped.d_date AS ship_date,
       i_item_id, i_product_name, i_brand, i_class, i_category,
       bill_c.c_customer_id AS bill_c_customer_id,
       bill_cd.cd_gender AS bill_cd_gender,
       bill_hd.hd_income_band_sk AS bill_hd_income_band_sk,
       bill_ca.ca_state AS bill_ca_state,
       ship_c.c_customer_id AS ship_c_customer_id,
       ship_cd.cd_gender AS ship_cd_gender,
       ship_hd.hd_income_band_sk AS ship_hd_income_band_sk,
       ship_ca.ca_state AS ship_ca_state,
       wp_web_page_id, wp_type, web_name, sm_type, sm_carrier, w_warehouse_name,
       wr_returned_date_sk, wr_return_quantity, wr_return_amt, wr_net_loss
FROM silver_web_sales sale
JOIN silver_date_dim sold ON sold.d_date_sk = ws_sold_date_sk
JOIN silver_date_dim shipped ON shipped.d_date_sk = ws_ship_date_sk
JOIN silver_item ON i_item_sk = ws_item_sk
JOIN silver_web_page ON wp_web_page_sk = ws_web_page_sk
LEFT JOIN silver_web_site ON web_site_sk = ws_web_site_sk
JOIN silver_ship_mode ON sm_ship_mode_sk = ws_ship_mode_sk
JOIN silver_warehouse ON w_warehouse_sk = ws_warehouse_sk
JOIN silver_customer bill_c ON bill_c.c_customer_sk = ws_bill_customer_sk
JOIN silver_customer_demographics bill_cd ON bill_cd.cd_demo_sk = ws_bill_cdemo_sk
JOIN silver_household_demographics bill_hd ON bill_hd.hd_demo_sk = ws_bill_hdemo_sk
JOIN silver_customer_address bill_ca ON bill_ca.ca_address_sk = ws_bill_addr_sk
JOIN silver_customer ship_c ON ship_c.c_customer_sk = ws_ship_customer_sk
JOIN silver_customer_demographics ship_cd ON ship_cd.cd_demo_sk = ws_ship_cdemo_sk
JOIN silver_household_demographics ship_hd ON ship_hd.hd_demo_sk = ws_ship_hdemo_sk
JOIN silver_customer_address ship_ca ON ship_ca.ca_address_sk = ws_ship_addr_sk
LEFT JOIN silver_web_returns ON wr_order_number = ws_order_number AND wr_item_sk = ws_item_sk
