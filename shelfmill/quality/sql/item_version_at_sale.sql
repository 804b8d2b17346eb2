SELECT item_sk, sold_day, line_count, version.i_item_sk::BIGINT AS valid_item_sk,
       CASE WHEN valid_item_sk IS NULL THEN 'none'
            WHEN valid_item_sk = item_sk THEN 'same'
            ELSE 'other' END AS status
FROM (
    SELECT item_sk, sold_day, count(*) AS line_count
    FROM sales_lines
    WHERE channel = 'store' AND sold_day IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN bronze_item booked ON booked.i_item_sk::BIGINT = item_sk
LEFT JOIN silver_item_current version
       ON version.i_item_id = booked.i_item_id
      AND sold_day BETWEEN version.i_rec_start_date AND coalesce(version.i_rec_end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY item_sk, sold_day ORDER BY version.i_rec_start_date DESC, valid_item_sk DESC
) = 1
