SELECT 'customers' AS entity, batch_id, line_no, CASE WHEN NOT accepted THEN 'missing_column' WHEN CUSTOMER_ID IS NULL THEN 'bad_number' ELSE 'bad_date' END AS reason, CASE WHEN accepted THEN CASE WHEN CUSTOMER_ID IS NULL THEN 'CUSTOMER_ID' WHEN SIGNUP_DATE IS NULL THEN 'SIGNUP_DATE' END END AS bad_column, CASE WHEN accepted THEN CASE WHEN CUSTOMER_ID IS NULL THEN CUSTOMER_ID_TEXT WHEN SIGNUP_DATE IS NULL THEN SIGNUP_DATE_TEXT END END AS raw_value FROM cust_typed WHERE first_delivery AND NOT (accepted AND CUSTOMER_ID IS NOT NULL AND SIGNUP_DATE IS NOT NULL)
UNION ALL
SELECT 'orders' AS entity, batch_id, line_no, CASE WHEN NOT accepted THEN 'missing_column' WHEN ORDER_ID IS NULL OR CUSTOMER_ID IS NULL OR AMOUNT IS NULL THEN 'bad_number' ELSE 'bad_date' END AS reason, CASE WHEN accepted THEN CASE WHEN ORDER_ID IS NULL THEN 'ORDER_ID' WHEN CUSTOMER_ID IS NULL THEN 'CUSTOMER_ID' WHEN ORDER_DATE IS NULL THEN 'ORDER_DATE' WHEN AMOUNT IS NULL THEN 'AMOUNT' END END AS bad_column, CASE WHEN accepted THEN CASE WHEN ORDER_ID IS NULL THEN ORDER_ID_TEXT WHEN CUSTOMER_ID IS NULL THEN CUSTOMER_ID_TEXT WHEN ORDER_DATE IS NULL THEN ORDER_DATE_TEXT WHEN AMOUNT IS NULL THEN AMOUNT_TEXT END END AS raw_value FROM ord_typed WHERE first_delivery AND NOT (accepted AND ORDER_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL AND AMOUNT IS NOT NULL AND ORDER_DATE IS NOT NULL)
