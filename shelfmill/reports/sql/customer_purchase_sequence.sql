SELECT *, row_number() OVER visits AS visit_no,
       (sold_day - lag(sold_day) OVER visits)::INTEGER AS gap_days,
       (sum(net_paid) OVER visits)::DECIMAL(28, 2) AS running_net_paid
FROM (
    SELECT customer_sk, order_number AS ticket_number, min(sold_day) AS sold_day,
           sum(net_paid)::DECIMAL(28, 2) AS net_paid
    FROM sales_lines
    WHERE channel = 'store' AND order_number IS NOT NULL AND sold_day IS NOT NULL
    GROUP BY ALL
)
WINDOW visits AS (PARTITION BY customer_sk ORDER BY sold_day, ticket_number)
