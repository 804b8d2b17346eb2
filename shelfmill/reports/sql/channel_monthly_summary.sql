SELECT channel,
       coalesce(strftime(coalesce(sold_day, returned_day), '%Y-%m'), 'unknown') AS year_month,
       count(quantity) AS sales_lines,
       coalesce(sum(COLUMNS(['net_paid', 'net_profit'])), 0)::DECIMAL(28, 2),
       count(return_quantity) AS return_lines,
       coalesce(sum(COLUMNS(['return_amount', 'net_loss'])), 0)::DECIMAL(28, 2),
       sum(coalesce(net_paid, -return_amount))::DECIMAL(28, 2) AS net_revenue
FROM (SELECT * FROM sales_lines UNION ALL BY NAME SELECT * FROM return_lines)
GROUP BY ALL
