SELECT s_store_sk, s_store_id, s_store_name, s_city, s_state, s_country,
       CASE WHEN regexp_full_match(s_zip, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(trunc(TRY_CAST(s_zip AS DECIMAL(38, 20))) AS INTEGER) END AS s_zip
FROM bronze_store
