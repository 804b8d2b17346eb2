SELECT *, list_sort(list_distinct([
    if(cr_returned_date_sk IS NULL, 'cr_returned_date_sk', NULL),
    if(cr_item_sk IS NULL, 'cr_item_sk', NULL),
    if(cr_refunded_customer_sk IS NULL, 'cr_refunded_customer_sk', NULL),
    if(cr_refunded_cdemo_sk IS NULL, 'cr_refunded_cdemo_sk', NULL),
    if(cr_refunded_hdemo_sk IS NULL, 'cr_refunded_hdemo_sk', NULL),
    if(cr_refunded_addr_sk IS NULL, 'cr_refunded_addr_sk', NULL),
    if(cr_call_center_sk IS NULL, 'cr_call_center_sk', NULL),
    if(cr_catalog_page_sk IS NULL, 'cr_catalog_page_sk', NULL),
    if(cr_ship_mode_sk IS NULL, 'cr_ship_mode_sk', NULL),
    if(cr_warehouse_sk IS NULL, 'cr_warehouse_sk', NULL),
    if(cr_reason_sk IS NULL, 'cr_reason_sk', NULL)
])) AS faults
FROM catalog_returns
