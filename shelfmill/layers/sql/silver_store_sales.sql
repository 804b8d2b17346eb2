SELECT COLUMNS(['ss_sold_date_sk', 'ss_item_sk', 'ss_customer_sk', 'ss_cdemo_sk', 'ss_hdemo_sk',
                'ss_addr_sk', 'ss_store_sk', 'ss_promo_sk', 'ss_ticket_number'])::VARCHAR,
       coalesce(ss_quantity, 0) AS ss_quantity,
       coalesce(
           COLUMNS('(cost|price|amt|amount|tax|paid|ship|profit|fee|cash|charge|credit|loss)$'), 0
       )::DECIMAL(18, 2)
FROM checked_store_sales
WHERE len(faults) = 0
