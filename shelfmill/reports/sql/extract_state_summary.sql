SELECT ca_state, i_category,
       count(DISTINCT ss_customer_sk) AS customer_count,
       count(DISTINCT ss_ticket_number) AS ticket_count,
       count(DISTINCT ss_ticket_number || '/' || ss_item_sk) AS sold_lines,
       count(DISTINCT ss_ticket_number || '/' || ss_item_sk)
           FILTER (sr_returned_date_sk IS NOT NULL) AS returned_lines
FROM gold_sales
GROUP BY ALL
