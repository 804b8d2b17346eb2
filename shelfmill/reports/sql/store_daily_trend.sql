WITH daily AS (
    SELECT store_sk, sold_day, sum(net_paid)::DECIMAL(28, 2) AS net_paid
    FROM sales_lines
    WHERE channel = 'store' AND sold_day IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(net_paid)::DECIMAL(28, 2) FROM daily
        WHERE store_sk = today.store_sk
          AND sold_day BETWEEN today.sold_day - 27 AND today.sold_day) AS net_paid_28d,
       (SELECT net_paid FROM daily
        WHERE store_sk = today.store_sk AND sold_day = today.sold_day - 364) AS net_paid_year_ago
FROM daily today
