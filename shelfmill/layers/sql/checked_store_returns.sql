SELECT *, list_sort(list_distinct([
    if(sr_returned_date_sk IS NULL, 'sr_returned_date_sk', NULL),
    if(sr_item_sk IS NULL, 'sr_item_sk', NULL),
    if(sr_customer_sk IS NULL, 'sr_customer_sk', NULL),
    if(sr_cdemo_sk IS NULL, 'sr_cdemo_sk', NULL),
    if(sr_hdemo_sk IS NULL, 'sr_hdemo_sk', NULL),
    if(sr_addr_sk IS NULL, 'sr_addr_sk', NULL),
    if(sr_store_sk IS NULL, 'sr_store_sk', NULL),
    if(sr_reason_sk IS NULL, 'sr_reason_sk', NULL),
    if(sr_return_quantity < 0, 'sr_return_quantity', NULL),
    if(sr_return_amt < 0, 'sr_return_amt', NULL),
    if(sr_return_tax < 0, 'sr_return_tax', NULL),
    if(sr_return_amt_inc_tax < 0, 'sr_return_amt_inc_tax', NULL),
    if(sr_fee < 0, 'sr_fee', NULL),
    if(sr_return_ship_cost < 0, 'sr_return_ship_cost', NULL),
    if(sr_refunded_cash < 0, 'sr_refunded_cash', NULL),
    if(sr_reversed_charge < 0, 'sr_reversed_charge', NULL),
    if(sr_store_credit < 0, 'sr_store_credit', NULL),
    if(sr_net_loss < 0, 'sr_net_loss', NULL)
])) AS faults
FROM store_returns
