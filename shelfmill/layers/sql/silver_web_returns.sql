SELECT wr_returned_date_sk::VARCHAR AS wr_returned_date_sk, wr_item_sk::VARCHAR AS wr_item_sk,
       wr_refunded_cdemo_sk::VARCHAR AS wr_refunded_cdemo_sk,
       wr_refunded_hdemo_sk::VARCHAR AS wr_refunded_hdemo_sk,
       wr_refunded_addr_sk::VARCHAR AS wr_refunded_addr_sk,
       wr_returning_customer_sk::VARCHAR AS wr_returning_customer_sk,
       wr_refunded_customer_sk::VARCHAR AS wr_refunded_customer_sk,
       wr_returning_cdemo_sk::VARCHAR AS wr_returning_cdemo_sk,
       wr_returning_hdemo_sk::VARCHAR AS wr_returning_hdemo_sk,
       wr_returning_addr_sk::VARCHAR AS wr_returning_addr_sk,
       wr_web_page_sk::VARCHAR AS wr_web_page_sk, wr_reason_sk::VARCHAR AS wr_reason_sk,
       wr_order_number::VARCHAR AS wr_order_number,
       coalesce(wr_return_quantity, 0) AS wr_return_quantity,
       coalesce(
           COLUMNS('(cost|price|amt|amount|tax|paid|ship|profit|fee|cash|charge|credit|loss)$'), 0
       )::DECIMAL(18, 2)
FROM checked_web_returns
WHERE len(faults) = 0
