SELECT * REPLACE (coalesce(i_current_price, 0) AS i_current_price,
                  coalesce(i_wholesale_cost, 0) AS i_wholesale_cost,
                  coalesce(i_size, 0) AS i_size,
                  coalesce(i_units, 0) AS i_units)
FROM typed_item
WHERE COLUMNS('^i_(item_sk|category_id|manufact_id|manager_id)$') IS NOT NULL
  AND least(i_current_price, i_wholesale_cost, i_size, i_units, 0) >= 0
  AND i_rec_start_date <= i_rec_end_date
