WITH delays AS (
    SELECT channel, warehouse::BIGINT AS warehouse_sk, mode::BIGINT AS ship_mode_sk,
           shipped.d_date - sold.d_date AS delay
    FROM (
        SELECT 'web', ws_warehouse_sk, ws_ship_mode_sk, ws_sold_date_sk, ws_ship_date_sk
        FROM silver_web_sales
        UNION ALL
        SELECT 'catalog', cs_warehouse_sk, cs_ship_mode_sk, cs_sold_date_sk, cs_ship_date_sk
        FROM silver_catalog_sales
    ) AS lines(channel, warehouse, mode, sold_sk, ship_sk)
    LEFT JOIN silver_date_dim sold ON sold.d_date_sk = sold_sk
    LEFT JOIN silver_date_dim shipped ON shipped.d_date_sk = ship_sk
)
SELECT channel, warehouse_sk, ship_mode_sk,
       count(*) FILTER (delay IS NULL) AS unknown_count,
       count(*) FILTER (delay < 0) AS negative_count,
       count(*) FILTER (delay BETWEEN 0 AND 3) AS days_0_3,
       count(*) FILTER (delay BETWEEN 4 AND 7) AS days_4_7,
       count(*) FILTER (delay BETWEEN 8 AND 30) AS days_8_30,
       count(*) FILTER (delay > 30) AS days_over_30,
       avg(delay) FILTER (delay >= 0) AS mean_days
FROM delays
GROUP BY ALL
