, base AS (SELECT CUSTOMER_ID, ('2025-01-01'::DATE - max(ORDER_DATE))::INTEGER AS recency_days, count(*) AS frequency,
            (CASE WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 0 THEN (sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37))::DECIMAL(38,0) WHEN count(AMOUNT) FILTER (WHERE abs(AMOUNT) >= 1e37) = 1 AND abs(coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37)) <= 99999999999999999999999999999999999999::HUGEINT THEN (coalesce(sum((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) < 1e37), 0) + max((AMOUNT)::HUGEINT) FILTER (WHERE abs(AMOUNT) >= 1e37))::DECIMAL(38,0) END) AS monetary FROM done WHERE CUSTOMER_ID IN (SELECT CUSTOMER_ID FROM cur_customers) GROUP BY 1),
n AS (SELECT count(*) AS n FROM base),
s AS (SELECT b.*, (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n))::INTEGER AS r_score,
        (1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n.n))::INTEGER AS f_score,
        (1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n.n))::INTEGER AS m_score FROM base b, n)
SELECT CUSTOMER_ID, recency_days, frequency, monetary, r_score, f_score, m_score,
  r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS segment FROM s
