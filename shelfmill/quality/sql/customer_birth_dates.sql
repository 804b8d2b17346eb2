SELECT c_customer_sk::VARCHAR AS c_customer_sk,
       CASE WHEN c_birth_year BETWEEN 1000 AND 9999
            THEN try(make_date(c_birth_year, c_birth_month, c_birth_day)) END AS dob,
       CASE WHEN c_birth_year IS NULL OR c_birth_month IS NULL OR c_birth_day IS NULL THEN 'missing'
            WHEN dob IS NULL THEN 'invalid'
            ELSE 'ok' END AS dob_status
FROM customer_dim
