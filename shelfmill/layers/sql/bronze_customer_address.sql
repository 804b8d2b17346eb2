SELECT nullif(regexp_replace(COLUMNS(*)::VARCHAR, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '')
FROM customer_address
