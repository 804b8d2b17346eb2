SELECT store_sk, sale_year,
       (row_number() OVER (store_year ORDER BY net_paid DESC, item_sk))::INTEGER AS item_rank,
       item_sk, net_paid,
       net_paid::DOUBLE / nullif(sum(net_paid) OVER store_year, 0)::DOUBLE AS revenue_share
FROM (
    SELECT store_sk, year(sold_day)::INTEGER AS sale_year, item_sk,
           sum(net_paid)::DECIMAL(28, 2) AS net_paid
    FROM sales_lines
    WHERE channel = 'store' AND sold_day IS NOT NULL
    GROUP BY ALL
)
WINDOW store_year AS (PARTITION BY store_sk, sale_year)
QUALIFY item_rank <= 10
