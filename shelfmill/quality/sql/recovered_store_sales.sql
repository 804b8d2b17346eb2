WITH agreed AS (
    SELECT ss_ticket_number,
           if(count(DISTINCT COLUMNS('(date|customer|demo|addr|store)_sk$')) = 1,
              any_value(COLUMNS('(date|customer|demo|addr|store)_sk$')), NULL)
    FROM store_sales
    GROUP BY ss_ticket_number
), repaired AS (
    SELECT line.* REPLACE (
        coalesce(line.ss_sold_date_sk, agreed.ss_sold_date_sk) AS ss_sold_date_sk,
        coalesce(line.ss_customer_sk, agreed.ss_customer_sk) AS ss_customer_sk,
        coalesce(line.ss_cdemo_sk, agreed.ss_cdemo_sk) AS ss_cdemo_sk,
        coalesce(line.ss_hdemo_sk, agreed.ss_hdemo_sk) AS ss_hdemo_sk,
        coalesce(line.ss_addr_sk, agreed.ss_addr_sk) AS ss_addr_sk,
        coalesce(line.ss_store_sk, agreed.ss_store_sk) AS ss_store_sk)
    FROM checked_store_sales line
    JOIN agreed USING (ss_ticket_number)
    WHERE len(faults) > 0
      AND list_has_all(['ss_sold_date_sk', 'ss_customer_sk', 'ss_cdemo_sk', 'ss_hdemo_sk',
                        'ss_addr_sk', 'ss_store_sk'], faults)
)
SELECT COLUMNS('((date|item|customer|demo|addr|store|promo)_sk|number)$')::VARCHAR,
       coalesce(ss_quantity, 0) AS ss_quantity,
       coalesce(COLUMNS('(cost|price|amt|tax|paid|profit)$'), 0)::DECIMAL(18, 2),
       array_to_string(faults, ',') AS repaired_columns
FROM repaired
WHERE COLUMNS('(date|customer|demo|addr|store)_sk$') IS NOT NULL
