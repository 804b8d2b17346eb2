SELECT order_number AS ticket_number, item_sk, sold_day, returned_day, quantity AS sold_quantity,
       net_paid, return_quantity, return_amount
FROM sales_lines
JOIN return_lines USING (channel, order_number, item_sk)
WHERE channel = 'store' AND returned_day - sold_day BETWEEN 0 AND 60
