SELECT CASE WHEN GROUPING(COUNTRY, month) = 0 THEN 'month' WHEN GROUPING(COUNTRY, month) = 1 THEN 'country' ELSE 'all' END AS level,
  COUNTRY, month, count(*) AS orders, (CASE WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 0 THEN (sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37))::DECIMAL(38,0) WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 1 AND abs(coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37))::DECIMAL(38,0) END) AS revenue
FROM (SELECT *, date_trunc('month', ORDER_DATE)::DATE AS month FROM known_done) GROUP BY ROLLUP (COUNTRY, month)
