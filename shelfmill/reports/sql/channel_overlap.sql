SELECT sale_year, channel_mix, count(*) AS customer_count, sum(paid)::DECIMAL(28, 2) AS net_paid
FROM (
    SELECT year(sold_day)::INTEGER AS sale_year, customer_sk, sum(net_paid) AS paid,
           string_agg(DISTINCT channel, '+' ORDER BY channel) AS channel_mix
    FROM sales_lines
    WHERE sold_day IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
