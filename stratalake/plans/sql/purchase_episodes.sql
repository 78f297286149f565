, d AS (SELECT *, CASE WHEN lag(ORDER_DATE) OVER w IS NULL OR ORDER_DATE - lag(ORDER_DATE) OVER w > 30 THEN 1 ELSE 0 END AS s
           FROM done WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY ORDER_DATE, ORDER_ID)),
e AS (SELECT *, sum(s) OVER (PARTITION BY CUSTOMER_ID ORDER BY ORDER_DATE, ORDER_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INTEGER AS episode_no FROM d)
SELECT CUSTOMER_ID, episode_no, min(ORDER_DATE) AS start_date, max(ORDER_DATE) AS end_date, count(*) AS orders, (CASE WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 0 THEN (sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37))::DECIMAL(38,0) WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 1 AND abs(coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37))::DECIMAL(38,0) END) AS revenue
FROM e GROUP BY CUSTOMER_ID, episode_no
