SELECT channel, reason_sk,
       (SELECT min(r_reason_desc) FROM silver_reason
        WHERE r_reason_sk::BIGINT = reason_sk) AS reason_desc,
       count(*) AS return_lines, sum(net_loss)::DECIMAL(28, 2) AS net_loss,
       count(returned_day - first_sale) AS lag_count,
       median(returned_day - first_sale)::DOUBLE AS median_lag_days
FROM return_lines
LEFT JOIN (
    SELECT channel, order_number, item_sk, min(sold_day) AS first_sale FROM sales_lines GROUP BY ALL
) USING (channel, order_number, item_sk)
GROUP BY channel, reason_sk
