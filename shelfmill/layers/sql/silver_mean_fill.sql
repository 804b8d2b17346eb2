WITH cents AS (
    UNPIVOT (SELECT (COLUMNS('(cost|price|amt|tax|paid|profit)$') * 100)::HUGEINT FROM store_sales)
    ON COLUMNS(*)
), column_means AS (
    SELECT name,
           sign(sum(value)) * ((2 * abs(sum(value)) + count(*)) // (2 * count(*))) AS mean_cents
    FROM cents
    GROUP BY name
), means AS (
    SELECT map(list(name), list(mean_cents::DECIMAL(18, 0) * 0.01)) AS mean FROM column_means
), filled AS (
    SELECT COLUMNS(['ss_sold_date_sk', 'ss_item_sk', 'ss_customer_sk', 'ss_cdemo_sk',
                    'ss_hdemo_sk', 'ss_addr_sk', 'ss_store_sk', 'ss_promo_sk',
                    'ss_ticket_number'])::VARCHAR,
           coalesce(ss_quantity, trunc(avg(ss_quantity) OVER ()), 0)::INTEGER AS ss_quantity,
           coalesce(ss_wholesale_cost, mean['ss_wholesale_cost'], 0)::DECIMAL(18, 2)
               AS ss_wholesale_cost,
           coalesce(ss_list_price, mean['ss_list_price'], 0)::DECIMAL(18, 2) AS ss_list_price,
           coalesce(ss_sales_price, mean['ss_sales_price'], 0)::DECIMAL(18, 2) AS ss_sales_price,
           coalesce(ss_ext_discount_amt, mean['ss_ext_discount_amt'], 0)::DECIMAL(18, 2)
               AS ss_ext_discount_amt,
           coalesce(ss_ext_sales_price, mean['ss_ext_sales_price'], 0)::DECIMAL(18, 2)
               AS ss_ext_sales_price,
           coalesce(ss_ext_wholesale_cost, mean['ss_ext_wholesale_cost'], 0)::DECIMAL(18, 2)
               AS ss_ext_wholesale_cost,
           coalesce(ss_ext_list_price, mean['ss_ext_list_price'], 0)::DECIMAL(18, 2)
               AS ss_ext_list_price,
           coalesce(ss_ext_tax, mean['ss_ext_tax'], 0)::DECIMAL(18, 2) AS ss_ext_tax,
           coalesce(ss_coupon_amt, mean['ss_coupon_amt'], 0)::DECIMAL(18, 2) AS ss_coupon_amt,
           coalesce(ss_net_paid, mean['ss_net_paid'], 0)::DECIMAL(18, 2) AS ss_net_paid,
           coalesce(ss_net_paid_inc_tax, mean['ss_net_paid_inc_tax'], 0)::DECIMAL(18, 2)
               AS ss_net_paid_inc_tax,
           coalesce(ss_net_profit, mean['ss_net_profit'], 0)::DECIMAL(18, 2) AS ss_net_profit
    FROM store_sales, means
)
SELECT *
FROM filled
WHERE COLUMNS('_sk$') IS NOT NULL
  AND least(ss_quantity, ss_wholesale_cost, ss_list_price, ss_sales_price, ss_ext_discount_amt,
            ss_ext_sales_price, ss_ext_wholesale_cost, ss_ext_list_price, ss_ext_tax,
            ss_coupon_amt, ss_net_profit) >= 0
