SELECT *
FROM (
    SELECT ws_bill_customer_sk AS customer_sk, ws_item_sk AS item_sk, count(*) AS web_lines,
           sum(ws_quantity)::BIGINT AS web_quantity,
           sum(ws_net_paid)::DECIMAL(28, 2) AS web_net_paid
    FROM silver_web_sales
    GROUP BY ALL
)
FULL JOIN (
    SELECT cs_bill_customer_sk AS customer_sk, cs_item_sk AS item_sk, count(*) AS catalog_lines,
           sum(cs_quantity)::BIGINT AS catalog_quantity,
           sum(cs_net_paid)::DECIMAL(28, 2) AS catalog_net_paid
    FROM silver_catalog_sales
    GROUP BY ALL
) USING (customer_sk, item_sk)
