SELECT (3 - grouping(channel) - grouping(i_category) - grouping(i_class))::INTEGER AS depth,
       channel, i_category, i_class, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(net_paid)::DECIMAL(28, 2) AS net_paid, sum(net_profit)::DECIMAL(28, 2) AS net_profit,
       sum(net_profit)::DOUBLE / nullif(sum(net_paid), 0)::DOUBLE AS margin
FROM sales_lines
LEFT JOIN bronze_item ON i_item_sk::BIGINT = item_sk
GROUP BY ROLLUP (channel, i_category, i_class)
HAVING count(*) > 0
