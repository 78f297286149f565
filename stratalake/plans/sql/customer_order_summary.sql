SELECT c.CUSTOMER_ID, c.COUNTRY, count(o.ORDER_ID) AS order_count,
  count(o.ORDER_ID) FILTER (WHERE o.STATUS = 'COMPLETED') AS completed_orders,
  CASE WHEN count(o.ORDER_ID) FILTER (WHERE o.STATUS = 'COMPLETED') = 0 THEN 0::DECIMAL(38,0)
       ELSE (CASE WHEN count(CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END) FILTER (WHERE abs(CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END) >= 1e37) = 0 THEN (sum((CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END)::HUGEINT) FILTER (WHERE abs(CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END) < 1e37))::DECIMAL(38,0) WHEN count(CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END) FILTER (WHERE abs(CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END) >= 1e37) = 1 AND abs(coalesce(sum((CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END)::HUGEINT) FILTER (WHERE abs(CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END) < 1e37), 0) + max((CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END)::HUGEINT) FILTER (WHERE abs(CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END) >= 1e37)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END)::HUGEINT) FILTER (WHERE abs(CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END) < 1e37), 0) + max((CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END)::HUGEINT) FILTER (WHERE abs(CASE WHEN o.STATUS = 'COMPLETED' THEN o.AMOUNT END) >= 1e37))::DECIMAL(38,0) END) END AS revenue,
  min(o.ORDER_DATE) AS first_order_date, max(o.ORDER_DATE) AS last_order_date
FROM cur_customers c LEFT JOIN cur_orders o ON c.CUSTOMER_ID = o.CUSTOMER_ID GROUP BY c.CUSTOMER_ID, c.COUNTRY
