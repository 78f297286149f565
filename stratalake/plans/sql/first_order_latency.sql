SELECT c.CUSTOMER_ID, c.SIGNUP_DATE, min(d.ORDER_DATE) AS first_order_date,
  (min(d.ORDER_DATE) - c.SIGNUP_DATE)::INTEGER AS latency_days
FROM cur_customers c JOIN done d USING (CUSTOMER_ID) GROUP BY c.CUSTOMER_ID, c.SIGNUP_DATE
