WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_members)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_count,
       a.baskets AS count_a, b.baskets AS count_b,
       pair_count * (SELECT count(DISTINCT basket) FROM basket_members) / (count_a * count_b)
           AS lift
FROM counted a
JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY item_a, item_b, count_a, count_b
HAVING pair_count >= 3
