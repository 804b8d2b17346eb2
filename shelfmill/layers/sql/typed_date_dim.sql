SELECT d_date_sk,
       try(make_date(nullif(nullif(part.y, '')::INTEGER, 0),
                     coalesce(nullif(part.m, ''), '1')::INTEGER,
                     coalesce(nullif(part.d, ''), '1')::INTEGER)) AS d_date
FROM (
    SELECT d_date_sk,
           regexp_extract(d_date, '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$',
                          ['y', 'm', 'd']) AS part
    FROM bronze_date_dim
)
