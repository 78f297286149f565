SELECT row_number() OVER (ORDER BY high + low // 1000000000000000000 DESC, low % 1000000000000000000 DESC, CUSTOMER_ID)::INTEGER AS rank, CUSTOMER_ID, FIRST_NAME, LAST_NAME, COUNTRY, revenue
FROM (SELECT c.*, r.revenue, r.high, r.low FROM cur_customers c JOIN (SELECT CUSTOMER_ID, (CASE WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 0 THEN (sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37))::DECIMAL(38,0) WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 1 AND abs(coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37))::DECIMAL(38,0) END) AS revenue, sum((AMOUNT::HUGEINT - (((AMOUNT::HUGEINT % 1000000000000000000) + 1000000000000000000) % 1000000000000000000)) // 1000000000000000000)::HUGEINT AS high, sum((((AMOUNT::HUGEINT % 1000000000000000000) + 1000000000000000000) % 1000000000000000000))::HUGEINT AS low FROM done GROUP BY 1) r USING (CUSTOMER_ID) WHERE high + low // 1000000000000000000 > 0 OR (high + low // 1000000000000000000 = 0 AND low % 1000000000000000000 > 0))
QUALIFY rank <= 100
