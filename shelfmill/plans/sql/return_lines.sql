SELECT channel, COLUMNS('^(order_number|(item|customer|reason)_sk)$')::BIGINT,
       d_date AS returned_day, return_quantity, return_amount, net_loss
FROM (
    SELECT 'store', sr_ticket_number, sr_item_sk, sr_customer_sk, sr_reason_sk,
           sr_returned_date_sk, sr_return_quantity, sr_return_amt, sr_net_loss
    FROM silver_store_returns
    UNION ALL
    SELECT 'catalog', cr_order_number, cr_item_sk, cr_refunded_customer_sk, cr_reason_sk,
           cr_returned_date_sk, cr_return_quantity, cr_return_amount, cr_net_loss
    FROM silver_catalog_returns
    UNION ALL
    SELECT 'web', wr_order_number, wr_item_sk, wr_refunded_customer_sk, wr_reason_sk,
           wr_returned_date_sk, wr_return_quantity, wr_return_amt, wr_net_loss
    FROM silver_web_returns
) AS lines(channel, order_number, item_sk, customer_sk, reason_sk,
           d_date_sk, return_quantity, return_amount, net_loss)
LEFT JOIN silver_date_dim USING (d_date_sk)
