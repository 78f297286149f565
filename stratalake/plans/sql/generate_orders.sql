SELECT id::DECIMAL(38,0) AS ORDER_ID, person::DECIMAL(38,0) AS CUSTOMER_ID, DATE '2024-12-31' AS ORDER_DATE,
  (100 + ('0x' || substr(md5('42:amount:' || id::VARCHAR), 1, 8))::BIGINT % 4901)::DECIMAL(38,0) AS AMOUNT, 'COMPLETED' AS STATUS
FROM (SELECT CUSTOMER_ID, row_number() OVER (ORDER BY ('0x' || substr(md5('42:place:' || ORDER_ID::VARCHAR), 1, 8))::BIGINT, ORDER_ID) AS id FROM cur_orders)
LEFT JOIN (SELECT CUSTOMER_ID, row_number() OVER (ORDER BY ('0x' || substr(md5('42:place:' || CUSTOMER_ID::VARCHAR), 1, 8))::BIGINT, CUSTOMER_ID) AS person FROM cur_customers) USING (CUSTOMER_ID)
