SELECT COLUMNS(['ws_sold_date_sk', 'ws_ship_date_sk', 'ws_item_sk', 'ws_bill_customer_sk',
                'ws_bill_cdemo_sk', 'ws_bill_hdemo_sk', 'ws_bill_addr_sk',
                'ws_ship_customer_sk', 'ws_ship_cdemo_sk', 'ws_ship_hdemo_sk',
                'ws_ship_addr_sk', 'ws_web_page_sk', 'ws_web_site_sk', 'ws_ship_mode_sk',
                'ws_warehouse_sk', 'ws_order_number'])::VARCHAR,
       coalesce(ws_quantity, 0) AS ws_quantity,
       coalesce(
           COLUMNS('(cost|price|amt|amount|tax|paid|ship|profit|fee|cash|charge|credit|loss)$'), 0
       )::DECIMAL(18, 2)
FROM checked_web_sales
WHERE len(faults) = 0
