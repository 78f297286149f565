SELECT CUSTOMER_ID, ORDER_ID, ORDER_DATE, AMOUNT,
  row_number() OVER w AS order_seq, (CASE WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) OVER w = 0 THEN (sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37) OVER w)::DECIMAL(38,0) WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) OVER w = 1 AND abs(coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37) OVER w, 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37) OVER w) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37) OVER w, 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37) OVER w)::DECIMAL(38,0) END) AS running_revenue
FROM done WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY ORDER_DATE, ORDER_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
