SELECT table_name, count(*) AS line_count,
       count(*) FILTER (delay IS NULL) AS undated_count,
       count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 7) AS over_a_week_count,
       quantile_cont(delay, 0.5) FILTER (delay >= 0) AS median_days,
       quantile_cont(delay, 0.99) FILTER (delay >= 0) AS p99_days,
       (max(delay) FILTER (delay >= 0))::INTEGER AS max_days
FROM fact_arrivals
GROUP BY ALL
