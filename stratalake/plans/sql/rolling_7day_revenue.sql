, dr AS (SELECT ORDER_DATE AS day, (CASE WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 0 THEN (sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37))::DECIMAL(38,0) WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 1 AND abs(coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37))::DECIMAL(38,0) END) AS revenue FROM done GROUP BY 1),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dr),
f AS (SELECT days.day, coalesce(dr.revenue, 0)::DECIMAL(38,0) AS revenue FROM days LEFT JOIN dr USING (day))
SELECT day, revenue, (CASE WHEN count(revenue) FILTER (WHERE abs(revenue) >= 1e37) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) = 0 THEN (sum((revenue)::HUGEINT) FILTER (WHERE abs(revenue) < 1e37) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))::DECIMAL(38,0) WHEN count(revenue) FILTER (WHERE abs(revenue) >= 1e37) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) = 1 AND abs(coalesce(sum((revenue)::HUGEINT) FILTER (WHERE abs(revenue) < 1e37) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW), 0) + max((revenue)::HUGEINT) FILTER (WHERE abs(revenue) >= 1e37) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((revenue)::HUGEINT) FILTER (WHERE abs(revenue) < 1e37) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW), 0) + max((revenue)::HUGEINT) FILTER (WHERE abs(revenue) >= 1e37) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))::DECIMAL(38,0) END) AS revenue_7d FROM f
