SELECT ss_store_sk AS store_sk, d_date AS sold_day,
       count(*) FILTER (load_date - d_date <= 30) AS line_count,
       coalesce(sum(ss_net_paid) FILTER (load_date - d_date <= 30), 0)::DECIMAL(28, 2) AS net_paid,
       count(*) FILTER (load_date - d_date > 30) AS late_count,
       coalesce(sum(ss_net_paid) FILTER (load_date - d_date > 30), 0)::DECIMAL(28, 2)
           AS late_net_paid
FROM checked_store_sales
JOIN silver_date_dim ON d_date_sk::BIGINT = ss_sold_date_sk
WHERE len(faults) = 0 AND d_date IS NOT NULL
GROUP BY ss_store_sk, d_date
