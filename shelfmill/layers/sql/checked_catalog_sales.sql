SELECT *, list_sort(list_distinct([
    if(cs_sold_date_sk IS NULL, 'cs_sold_date_sk', NULL),
    if(cs_ship_date_sk IS NULL, 'cs_ship_date_sk', NULL),
    if(cs_bill_customer_sk IS NULL, 'cs_bill_customer_sk', NULL),
    if(cs_bill_cdemo_sk IS NULL, 'cs_bill_cdemo_sk', NULL),
    if(cs_bill_hdemo_sk IS NULL, 'cs_bill_hdemo_sk', NULL),
    if(cs_bill_addr_sk IS NULL, 'cs_bill_addr_sk', NULL),
    if(cs_ship_customer_sk IS NULL, 'cs_ship_customer_sk', NULL),
    if(cs_call_center_sk IS NULL, 'cs_call_center_sk', NULL),
    if(cs_catalog_page_sk IS NULL, 'cs_catalog_page_sk', NULL),
    if(cs_ship_mode_sk IS NULL, 'cs_ship_mode_sk', NULL),
    if(cs_warehouse_sk IS NULL, 'cs_warehouse_sk', NULL),
    if(cs_item_sk IS NULL, 'cs_item_sk', NULL),
    if(cs_promo_sk IS NULL, 'cs_promo_sk', NULL),
    if(cs_order_number IS NULL, 'cs_order_number', NULL)
])) AS faults
FROM catalog_sales
