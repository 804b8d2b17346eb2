SELECT COLUMNS('(_sk|_number)$')::BIGINT,
       CASE WHEN regexp_full_match(wr_return_quantity, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(trunc(TRY_CAST(wr_return_quantity AS DECIMAL(38, 20))) AS INTEGER) END
       AS wr_return_quantity,
       TRY_CAST(regexp_extract(
           COLUMNS('(cost|price|amt|amount|tax|paid|ship|profit|fee|cash|charge|credit|loss)$'),
           '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 2)),
       load_date::DATE AS load_date
FROM bronze_web_returns
