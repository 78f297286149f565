SELECT CUSTOMER_ID, FIRST_NAME, LAST_NAME, COUNTRY, SIGNUP_DATE, STATUS FROM cur_customers c
WHERE NOT EXISTS (SELECT 1 FROM cur_orders o WHERE o.CUSTOMER_ID = c.CUSTOMER_ID)
