SELECT channel, item_sk, sold_quantity, coalesce(returned, 0) AS returned_quantity,
       CASE WHEN sold_quantity > 0 THEN returned_quantity / sold_quantity END AS return_rate
FROM (SELECT channel, item_sk, sum(quantity)::BIGINT AS sold_quantity FROM sales_lines GROUP BY ALL)
LEFT JOIN (
    SELECT channel, item_sk, sum(return_quantity)::BIGINT AS returned
    FROM return_lines
    SEMI JOIN sales_lines USING (channel, order_number, item_sk)
    GROUP BY ALL
) USING (channel, item_sk)
