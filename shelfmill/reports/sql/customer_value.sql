SELECT customer_sk, order_count, net_paid, coalesce(refunded, 0)::DECIMAL(28, 2) AS return_amount,
       first_day, last_day, (max(last_day) OVER () - last_day)::INTEGER AS idle_days,
       (1 + 5 * (rank() OVER (ORDER BY net_paid) - 1) // count(*) OVER ())::INTEGER
           AS spend_quintile
FROM (
    SELECT customer_sk, count(DISTINCT channel || order_number) AS order_count,
           sum(net_paid)::DECIMAL(28, 2) AS net_paid,
           min(sold_day) AS first_day, max(sold_day) AS last_day
    FROM sales_lines
    GROUP BY ALL
)
LEFT JOIN (
    SELECT customer_sk, sum(return_amount) AS refunded FROM return_lines GROUP BY ALL
) USING (customer_sk)
