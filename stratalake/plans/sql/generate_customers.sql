SELECT id::DECIMAL(38,0) AS CUSTOMER_ID, 'First' || id AS FIRST_NAME, 'Last' || id AS LAST_NAME,
  'user' || id || '@mail.com' AS EMAIL, ['US', 'IN', 'UK'][1 + ('0x' || substr(md5('42:country:' || id::VARCHAR), 1, 8))::BIGINT % 3] AS COUNTRY,
  DATE '2024-12-31' AS SIGNUP_DATE, 'ACTIVE' AS STATUS
FROM (SELECT row_number() OVER (ORDER BY ('0x' || substr(md5('42:place:' || CUSTOMER_ID::VARCHAR), 1, 8))::BIGINT, CUSTOMER_ID) AS id FROM cur_customers)
