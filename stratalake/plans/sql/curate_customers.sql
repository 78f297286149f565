SELECT CUSTOMER_ID, FIRST_NAME, LAST_NAME, EMAIL, COUNTRY, SIGNUP_DATE, STATUS FROM cust_lines
