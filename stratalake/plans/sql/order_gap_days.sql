SELECT ORDER_ID, CUSTOMER_ID, ORDER_DATE, lag(ORDER_ID) OVER w AS prev_order_id,
  (ORDER_DATE - lag(ORDER_DATE) OVER w)::INTEGER AS gap_days
FROM done WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY ORDER_DATE, ORDER_ID)
