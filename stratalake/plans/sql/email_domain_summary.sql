SELECT domain, count(*) AS customers, count(r.n) AS buyers,
  CASE WHEN count(r.n) FILTER (WHERE r.amount IS NULL) > 0 THEN NULL WHEN count(r.n) = 0 THEN 0::DECIMAL(38,0) ELSE (CASE WHEN count(r.amount) FILTER (WHERE abs(r.amount) >= 1e37) = 0 THEN (sum((r.amount)::HUGEINT) FILTER (WHERE abs(r.amount) < 1e37))::DECIMAL(38,0) WHEN count(r.amount) FILTER (WHERE abs(r.amount) >= 1e37) = 1 AND abs(coalesce(sum((r.amount)::HUGEINT) FILTER (WHERE abs(r.amount) < 1e37), 0) + max((r.amount)::HUGEINT) FILTER (WHERE abs(r.amount) >= 1e37)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((r.amount)::HUGEINT) FILTER (WHERE abs(r.amount) < 1e37), 0) + max((r.amount)::HUGEINT) FILTER (WHERE abs(r.amount) >= 1e37))::DECIMAL(38,0) END) END AS revenue
FROM (SELECT *, CASE WHEN strpos(EMAIL, '@') > 0 AND lower(regexp_replace(split_part(EMAIL, '@', -1), '^\s+|\s+$', '', 'g')) <> ''
                     THEN lower(regexp_replace(split_part(EMAIL, '@', -1), '^\s+|\s+$', '', 'g')) END AS domain FROM cur_customers) c
LEFT JOIN (SELECT CUSTOMER_ID, (CASE WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 0 THEN (sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37))::DECIMAL(38,0) WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 1 AND abs(coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37))::DECIMAL(38,0) END) AS amount, count(*) AS n FROM done GROUP BY CUSTOMER_ID) r USING (CUSTOMER_ID)
GROUP BY domain
