SELECT *, list_sort(list_distinct([
    if(ws_sold_date_sk IS NULL, 'ws_sold_date_sk', NULL),
    if(ws_ship_date_sk IS NULL, 'ws_ship_date_sk', NULL),
    if(ws_item_sk IS NULL, 'ws_item_sk', NULL),
    if(ws_bill_customer_sk IS NULL, 'ws_bill_customer_sk', NULL),
    if(ws_bill_cdemo_sk IS NULL, 'ws_bill_cdemo_sk', NULL),
    if(ws_bill_hdemo_sk IS NULL, 'ws_bill_hdemo_sk', NULL),
    if(ws_bill_addr_sk IS NULL, 'ws_bill_addr_sk', NULL),
    if(ws_ship_customer_sk IS NULL, 'ws_ship_customer_sk', NULL),
    if(ws_ship_cdemo_sk IS NULL, 'ws_ship_cdemo_sk', NULL),
    if(ws_ship_hdemo_sk IS NULL, 'ws_ship_hdemo_sk', NULL),
    if(ws_ship_addr_sk IS NULL, 'ws_ship_addr_sk', NULL),
    if(ws_web_page_sk IS NULL, 'ws_web_page_sk', NULL),
    if(ws_ship_mode_sk IS NULL, 'ws_ship_mode_sk', NULL),
    if(ws_warehouse_sk IS NULL, 'ws_warehouse_sk', NULL),
    if(ws_quantity < 0, 'ws_quantity', NULL),
    if(ws_wholesale_cost < 0, 'ws_wholesale_cost', NULL),
    if(ws_list_price < 0, 'ws_list_price', NULL),
    if(ws_sales_price < 0, 'ws_sales_price', NULL),
    if(ws_ext_discount_amt < 0, 'ws_ext_discount_amt', NULL),
    if(ws_ext_sales_price < 0, 'ws_ext_sales_price', NULL),
    if(ws_ext_wholesale_cost < 0, 'ws_ext_wholesale_cost', NULL),
    if(ws_ext_list_price < 0, 'ws_ext_list_price', NULL),
    if(ws_ext_tax < 0, 'ws_ext_tax', NULL),
    if(ws_coupon_amt < 0, 'ws_coupon_amt', NULL),
    if(ws_ext_ship_cost < 0, 'ws_ext_ship_cost', NULL),
    if(ws_net_paid < 0, 'ws_net_paid', NULL),
    if(ws_net_paid_inc_tax < 0, 'ws_net_paid_inc_tax', NULL),
    if(ws_net_paid_inc_ship < 0, 'ws_net_paid_inc_ship', NULL),
    if(ws_net_paid_inc_ship_tax < 0, 'ws_net_paid_inc_ship_tax', NULL),
    if(ws_net_profit < 0, 'ws_net_profit', NULL)
])) AS faults
FROM typed_web_sales
