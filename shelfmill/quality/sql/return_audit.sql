SELECT channel, order_number, item_sk, sold_quantity, returned_quantity,
       CASE WHEN sold_quantity IS NULL THEN 'no_sale'
            WHEN returned_quantity > sold_quantity THEN 'over_returned'
            WHEN first_return < first_sale THEN 'before_sale' END AS finding
FROM (
    SELECT channel, order_number, item_sk, sum(return_quantity)::BIGINT AS returned_quantity,
           min(returned_day) AS first_return
    FROM return_lines
    WHERE order_number IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT channel, order_number, item_sk, sum(quantity)::BIGINT AS sold_quantity,
           min(sold_day) AS first_sale
    FROM sales_lines
    GROUP BY ALL
) USING (channel, order_number, item_sk)
WHERE finding IS NOT NULL
