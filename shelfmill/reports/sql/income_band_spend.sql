WITH bands AS (
    SELECT ib_income_band_sk::BIGINT AS income_band_sk,
           min(ib_lower_bound) AS lower_bound, max(ib_upper_bound) AS upper_bound
    FROM silver_income_band
    GROUP BY ALL
), households AS (
    SELECT hd_demo_sk::BIGINT AS hdemo_sk, min(income_band_sk) AS income_band_sk
    FROM silver_household_demographics
    JOIN bands ON income_band_sk = hd_income_band_sk::BIGINT
    GROUP BY ALL
)
SELECT channel, income_band_sk, lower_bound, upper_bound,
       count(DISTINCT customer_sk) AS customer_count, count(*) AS line_count,
       sum(net_paid)::DECIMAL(28, 2) AS net_paid
FROM sales_lines
LEFT JOIN households USING (hdemo_sk)
LEFT JOIN bands USING (income_band_sk)
GROUP BY ALL
