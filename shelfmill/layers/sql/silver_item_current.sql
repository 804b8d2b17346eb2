SELECT * EXCLUDE (size_text, units_text)
         REPLACE (coalesce(i_current_price, 0) AS i_current_price,
                  coalesce(i_wholesale_cost, 0) AS i_wholesale_cost,
                  size_text AS i_size,
                  units_text AS i_units)
FROM typed_item
JOIN (
    SELECT i_item_sk, i_size AS size_text, i_units AS units_text,
           i_rec_end_date IS NULL AS is_current
    FROM bronze_item
) USING (i_item_sk)
WHERE COLUMNS('^i_(item_sk|category_id|manufact_id|manager_id)$') IS NOT NULL
  AND least(i_current_price, i_wholesale_cost, 0) >= 0
  AND i_rec_start_date IS NOT NULL
  AND (is_current OR i_rec_start_date <= i_rec_end_date)
