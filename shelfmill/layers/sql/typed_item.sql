SELECT * REPLACE (
       CASE WHEN regexp_full_match(i_rec_start_date, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(i_rec_start_date AS DATE) END AS i_rec_start_date,
       CASE WHEN regexp_full_match(i_rec_end_date, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(i_rec_end_date AS DATE) END AS i_rec_end_date,
       i_current_price::DOUBLE AS i_current_price,
       i_wholesale_cost::DOUBLE AS i_wholesale_cost,
       CASE WHEN regexp_full_match(i_size, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(i_size AS DOUBLE) END AS i_size,
       CASE WHEN regexp_full_match(i_units, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(trunc(TRY_CAST(i_units AS DECIMAL(38, 20))) AS INTEGER) END AS i_units)
FROM bronze_item
