WITH total AS (
    SELECT count(DISTINCT basket) AS baskets, greatest(5, baskets / 5000) AS needed
    FROM basket_members
), twos AS (
    SELECT basket, [a.item, b.item] AS items
    FROM basket_members a JOIN basket_members b USING (basket)
    WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY items) >= (SELECT needed FROM total)
), threes AS (
    SELECT basket, list_append(twos.items, item) AS items
    FROM twos JOIN basket_members USING (basket)
    WHERE item > twos.items[2]
    QUALIFY count(*) OVER (PARTITION BY twos.items, item) >= (SELECT needed FROM total)
), fours AS (
    SELECT basket, list_append(threes.items, item) AS items
    FROM threes JOIN basket_members USING (basket)
    WHERE item > threes.items[3]
    QUALIFY count(*) OVER (PARTITION BY threes.items, item) >= (SELECT needed FROM total)
)
SELECT array_to_string(items, ',') AS item_set, len(items)::INTEGER AS set_size,
       count(*) AS basket_count, count(*) / (SELECT baskets FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY items
