SELECT COLUMNS(['cr_returned_date_sk', 'cr_item_sk', 'cr_refunded_customer_sk',
                'cr_refunded_cdemo_sk', 'cr_refunded_hdemo_sk', 'cr_refunded_addr_sk',
                'cr_returning_customer_sk', 'cr_returning_cdemo_sk', 'cr_returning_hdemo_sk',
                'cr_returning_addr_sk', 'cr_call_center_sk', 'cr_catalog_page_sk',
                'cr_ship_mode_sk', 'cr_warehouse_sk', 'cr_reason_sk', 'cr_order_number'])::VARCHAR,
       coalesce(cr_return_quantity, 0) AS cr_return_quantity,
       coalesce(
           COLUMNS('(cost|price|amt|amount|tax|paid|ship|profit|fee|cash|charge|credit|loss)$'), 0
       )::DECIMAL(18, 2)
FROM checked_catalog_returns
WHERE len(faults) = 0
