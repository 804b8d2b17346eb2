SELECT COLUMNS(['sr_returned_date_sk', 'sr_item_sk', 'sr_customer_sk', 'sr_cdemo_sk',
                'sr_hdemo_sk', 'sr_addr_sk', 'sr_store_sk', 'sr_reason_sk',
                'sr_ticket_number'])::VARCHAR,
       coalesce(sr_return_quantity, 0) AS sr_return_quantity,
       coalesce(
           COLUMNS('(cost|price|amt|amount|tax|paid|ship|profit|fee|cash|charge|credit|loss)$'), 0
       )::DECIMAL(18, 2)
FROM checked_store_returns
WHERE len(faults) = 0
