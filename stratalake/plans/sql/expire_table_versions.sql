, months AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS version_month),
expired AS (
  SELECT CUSTOMER_ID FROM cur_customers WHERE STATUS = 'INACTIVE' AND SIGNUP_DATE < DATE '2024-01-01'
  AND CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM cur_orders WHERE ORDER_DATE >= DATE '2024-01-01')
),
known AS (SELECT DISTINCT version_month, CUSTOMER_ID FROM months JOIN cust_lines ON landed_at < version_month + INTERVAL 1 MONTH)
SELECT version_month, version_month >= DATE '2024-10-01' AS kept, count(k.CUSTOMER_ID) AS customers,
       CASE WHEN version_month >= DATE '2024-10-01' THEN count(e.CUSTOMER_ID) END AS purged_customers
FROM months LEFT JOIN known k USING (version_month) LEFT JOIN expired e ON k.CUSTOMER_ID = e.CUSTOMER_ID
GROUP BY version_month
