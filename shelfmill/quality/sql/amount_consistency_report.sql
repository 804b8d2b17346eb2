WITH lines AS (
    SELECT 'store_sales' AS table_name, 'ss_' AS prefix, COLUMNS('^ss_(.*)') AS '\1'
    FROM checked_store_sales WHERE len(faults) = 0
    UNION ALL BY NAME
    SELECT 'catalog_sales' AS table_name, 'cs_' AS prefix, COLUMNS('^cs_(.*)') AS '\1'
    FROM checked_catalog_sales WHERE len(faults) = 0
    UNION ALL BY NAME
    SELECT 'web_sales' AS table_name, 'ws_' AS prefix, COLUMNS('^ws_(.*)') AS '\1'
    FROM checked_web_sales WHERE len(faults) = 0
    UNION ALL BY NAME
    SELECT 'store_returns' AS table_name, 'sr_' AS prefix, COLUMNS('^sr_(.*)') AS '\1'
    FROM checked_store_returns WHERE len(faults) = 0
    UNION ALL BY NAME
    SELECT 'catalog_returns' AS table_name, 'cr_' AS prefix, COLUMNS('^cr_(.*)') AS '\1'
    FROM checked_catalog_returns WHERE len(faults) = 0
    UNION ALL BY NAME
    SELECT 'web_returns' AS table_name, 'wr_' AS prefix, COLUMNS('^wr_(.*)') AS '\1'
    FROM checked_web_returns WHERE len(faults) = 0
), named AS (
    SELECT *, coalesce(return_amt, return_amount) AS refund,
           coalesce(store_credit, account_credit) AS credit
    FROM lines
), balances AS (
    -- The terms of each balance add up to 0 on a consistent line.
    SELECT table_name, prefix, unnest([
        {tables: 'sales', amount: 'ext_sales_price',
         terms: [-ext_sales_price, quantity::HUGEINT * sales_price]},
        {tables: 'sales', amount: 'ext_list_price',
         terms: [-ext_list_price, quantity::HUGEINT * list_price]},
        {tables: 'sales', amount: 'ext_wholesale_cost',
         terms: [-ext_wholesale_cost, quantity::HUGEINT * wholesale_cost]},
        {tables: 'sales', amount: 'ext_discount_amt',
         terms: [-ext_discount_amt, ext_list_price, -ext_sales_price]},
        {tables: 'sales', amount: 'net_paid', terms: [-net_paid, ext_sales_price, -coupon_amt]},
        {tables: 'sales', amount: 'net_paid_inc_tax',
         terms: [-net_paid_inc_tax, net_paid, ext_tax]},
        {tables: '(web|catalog)_sales', amount: 'net_paid_inc_ship',
         terms: [-net_paid_inc_ship, net_paid, ext_ship_cost]},
        {tables: '(web|catalog)_sales', amount: 'net_paid_inc_ship_tax',
         terms: [-net_paid_inc_ship_tax, net_paid_inc_ship, ext_tax]},
        {tables: 'sales', amount: 'net_profit',
         terms: [-net_profit, net_paid, -ext_wholesale_cost]},
        {tables: 'returns', amount: if(prefix = 'cr_', 'return_amount', 'return_amt'),
         terms: [-refund, refunded_cash, reversed_charge, credit]},
        {tables: 'returns', amount: 'return_amt_inc_tax',
         terms: [-return_amt_inc_tax, refund, return_tax]},
        {tables: 'returns', amount: 'net_loss',
         terms: [-net_loss, return_tax, fee, return_ship_cost]}
    ]) AS balance
    FROM named
), gaps AS (
    SELECT table_name, prefix || balance.amount AS column_name,
           abs(coalesce(list_sum(balance.terms), 0)) AS gap,
           list_count(balance.terms) < len(balance.terms) AS filled
    FROM balances
    WHERE regexp_matches(table_name, balance.tables)
)
SELECT table_name, column_name, count(*) AS line_count, count(*) FILTER (gap > 0) AS mismatch_count,
       count(*) FILTER (gap > 0 AND filled) AS filled_count, sum(gap)::DECIMAL(28, 2) AS total_gap
FROM gaps
GROUP BY ALL
