SELECT COLUMNS(['cs_sold_date_sk', 'cs_ship_date_sk', 'cs_bill_customer_sk', 'cs_bill_cdemo_sk',
                'cs_bill_hdemo_sk', 'cs_bill_addr_sk', 'cs_ship_customer_sk',
                'cs_ship_cdemo_sk', 'cs_ship_hdemo_sk', 'cs_ship_addr_sk', 'cs_call_center_sk',
                'cs_catalog_page_sk', 'cs_ship_mode_sk', 'cs_warehouse_sk', 'cs_item_sk',
                'cs_promo_sk', 'cs_order_number'])::VARCHAR,
       coalesce(cs_quantity, 0) AS cs_quantity,
       coalesce(
           COLUMNS('(cost|price|amt|amount|tax|paid|ship|profit|fee|cash|charge|credit|loss)$'), 0
       )::DECIMAL(18, 2)
FROM checked_catalog_sales
WHERE len(faults) = 0
