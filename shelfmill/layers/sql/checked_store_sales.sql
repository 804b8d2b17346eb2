SELECT *, list_sort(list_distinct([
    if(ss_sold_date_sk IS NULL, 'ss_sold_date_sk', NULL),
    if(ss_item_sk IS NULL, 'ss_item_sk', NULL),
    if(ss_customer_sk IS NULL, 'ss_customer_sk', NULL),
    if(ss_cdemo_sk IS NULL, 'ss_cdemo_sk', NULL),
    if(ss_hdemo_sk IS NULL, 'ss_hdemo_sk', NULL),
    if(ss_addr_sk IS NULL, 'ss_addr_sk', NULL),
    if(ss_store_sk IS NULL, 'ss_store_sk', NULL),
    if(ss_promo_sk IS NULL, 'ss_promo_sk', NULL),
    if(ss_quantity < 0, 'ss_quantity', NULL),
    if(ss_wholesale_cost < 0, 'ss_wholesale_cost', NULL),
    if(ss_list_price < 0, 'ss_list_price', NULL),
    if(ss_sales_price < 0, 'ss_sales_price', NULL),
    if(ss_ext_discount_amt < 0, 'ss_ext_discount_amt', NULL),
    if(ss_ext_sales_price < 0, 'ss_ext_sales_price', NULL),
    if(ss_ext_wholesale_cost < 0, 'ss_ext_wholesale_cost', NULL),
    if(ss_ext_list_price < 0, 'ss_ext_list_price', NULL),
    if(ss_ext_tax < 0, 'ss_ext_tax', NULL),
    if(ss_coupon_amt < 0, 'ss_coupon_amt', NULL),
    if(ss_net_profit < 0, 'ss_net_profit', NULL)
])) AS faults
FROM store_sales
