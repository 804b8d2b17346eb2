SELECT DISTINCT ss_ticket_number AS basket, ss_item_sk::BIGINT AS item
FROM silver_store_sales
WHERE ss_ticket_number IS NOT NULL
