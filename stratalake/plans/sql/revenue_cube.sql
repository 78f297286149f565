SELECT COUNTRY, STATUS, GROUPING(COUNTRY) = 1 AS all_countries, GROUPING(STATUS) = 1 AS all_statuses,
  count(*) AS orders, (CASE WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 0 THEN (sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37))::DECIMAL(38,0) WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 1 AND abs(coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37))::DECIMAL(38,0) END) AS amount
FROM (SELECT o.*, c.COUNTRY FROM cur_orders o JOIN cur_customers c USING (CUSTOMER_ID)) GROUP BY CUBE (COUNTRY, STATUS)
