SELECT c.CUSTOMER_ID, c.FIRST_NAME, c.LAST_NAME, c.COUNTRY, o.ORDER_ID, o.ORDER_DATE, o.AMOUNT, o.STATUS
FROM cur_customers c LEFT JOIN cur_orders o ON c.CUSTOMER_ID = o.CUSTOMER_ID
