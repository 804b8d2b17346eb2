SELECT *, list_sort(list_distinct([
    if(wr_returned_date_sk IS NULL, 'wr_returned_date_sk', NULL),
    if(wr_item_sk IS NULL, 'wr_item_sk', NULL),
    if(wr_refunded_cdemo_sk IS NULL, 'wr_refunded_cdemo_sk', NULL),
    if(wr_refunded_hdemo_sk IS NULL, 'wr_refunded_hdemo_sk', NULL),
    if(wr_refunded_addr_sk IS NULL, 'wr_refunded_addr_sk', NULL),
    if(wr_web_page_sk IS NULL, 'wr_web_page_sk', NULL),
    if(wr_reason_sk IS NULL, 'wr_reason_sk', NULL),
    if(wr_return_quantity < 0, 'wr_return_quantity', NULL),
    if(wr_return_amt < 0, 'wr_return_amt', NULL),
    if(wr_return_tax < 0, 'wr_return_tax', NULL),
    if(wr_return_amt_inc_tax < 0, 'wr_return_amt_inc_tax', NULL),
    if(wr_fee < 0, 'wr_fee', NULL),
    if(wr_return_ship_cost < 0, 'wr_return_ship_cost', NULL),
    if(wr_refunded_cash < 0, 'wr_refunded_cash', NULL),
    if(wr_reversed_charge < 0, 'wr_reversed_charge', NULL),
    if(wr_account_credit < 0, 'wr_account_credit', NULL),
    if(wr_net_loss < 0, 'wr_net_loss', NULL)
])) AS faults
FROM typed_web_returns
