, expired AS (
  SELECT CUSTOMER_ID FROM cur_customers
  WHERE STATUS = 'INACTIVE' AND SIGNUP_DATE < DATE '2024-01-01'
    AND CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM cur_orders WHERE ORDER_DATE >= DATE '2024-01-01')
)
SELECT CUSTOMER_ID, CASE WHEN keep THEN FIRST_NAME END AS FIRST_NAME, CASE WHEN keep THEN LAST_NAME END AS LAST_NAME,
       CASE WHEN keep THEN EMAIL END AS EMAIL, COUNTRY, SIGNUP_DATE, STATUS
FROM (SELECT *, CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM expired) AS keep FROM cust_lines)
