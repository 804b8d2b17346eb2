SELECT channel, COLUMNS('^(order_number|(item|customer|hdemo|store|promo)_sk)$')::BIGINT,
       d_date AS sold_day, quantity, net_paid, net_profit
FROM (
    SELECT 'store', ss_ticket_number, ss_item_sk, ss_customer_sk, ss_hdemo_sk, ss_store_sk,
           ss_promo_sk, ss_sold_date_sk, ss_quantity, ss_net_paid, ss_net_profit
    FROM silver_store_sales
    UNION ALL
    SELECT 'catalog', cs_order_number, cs_item_sk, cs_bill_customer_sk, cs_bill_hdemo_sk, NULL,
           cs_promo_sk, cs_sold_date_sk, cs_quantity, cs_net_paid, cs_net_profit
    FROM silver_catalog_sales
    UNION ALL
    SELECT 'web', ws_order_number, ws_item_sk, ws_bill_customer_sk, ws_bill_hdemo_sk, NULL,
           NULL, ws_sold_date_sk, ws_quantity, ws_net_paid, ws_net_profit
    FROM silver_web_sales
) AS lines(channel, order_number, item_sk, customer_sk, hdemo_sk, store_sk,
           promo_sk, d_date_sk, quantity, net_paid, net_profit)
LEFT JOIN silver_date_dim USING (d_date_sk)
