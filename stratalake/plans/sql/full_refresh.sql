SELECT c.CUSTOMER_ID, c.FIRST_NAME, c.LAST_NAME, c.COUNTRY, o.ORDER_ID, o.ORDER_DATE, o.AMOUNT
FROM cust_lines c LEFT JOIN ord_lines o ON c.CUSTOMER_ID = o.CUSTOMER_ID
