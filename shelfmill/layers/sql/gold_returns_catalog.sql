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
       cc_name, cp_department, cp_catalog_number, sm_type, sm_carrier, w_warehouse_name,
       r_reason_desc, cs_sold_date_sk, cs_quantity, cs_sales_price, cs_net_paid
FROM silver_catalog_returns returned
JOIN silver_date_dim ON d_date_sk = cr_returned_date_sk
JOIN silver_item ON i_item_sk = cr_item_sk
JOIN silver_reason ON r_reason_sk = cr_reason_sk
JOIN silver_call_center ON cc_call_center_sk = cr_call_center_sk
JOIN silver_catalog_page ON cp_catalog_page_sk = cr_catalog_page_sk
JOIN silver_ship_mode ON sm_ship_mode_sk = cr_ship_mode_sk
JOIN silver_warehouse ON w_warehouse_sk = cr_warehouse_sk
JOIN silver_customer refunded_c ON refunded_c.c_customer_sk = cr_refunded_customer_sk
JOIN silver_customer_demographics refunded_cd ON refunded_cd.cd_demo_sk = cr_refunded_cdemo_sk
JOIN silver_household_demographics refunded_hd ON refunded_hd.hd_demo_sk = cr_refunded_hdemo_sk
JOIN silver_customer_address refunded_ca ON refunded_ca.ca_address_sk = cr_refunded_addr_sk
LEFT JOIN silver_customer returning_c ON returning_c.c_customer_sk = cr_returning_customer_sk
LEFT JOIN silver_customer_demographics returning_cd
  ON returning_cd.cd_demo_sk = cr_returning_cdemo_sk
LEFT JOIN silver_household_demographics returning_hd
  ON returning_hd.hd_demo_sk = cr_returning_hdemo_sk
LEFT JOIN silver_customer_address returning_ca ON returning_ca.ca_address_sk = cr_returning_addr_sk
LEFT JOIN silver_catalog_sales ON cs_order_number = cr_order_number AND cs_item_sk = cr_item_sk
