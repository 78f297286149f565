, last_day AS (SELECT max(landed_at)::DATE AS day FROM batches WHERE accepted AND entity = 'orders'),
days AS (SELECT DISTINCT CUSTOMER_ID, ORDER_DATE FROM known_done, last_day WHERE ORDER_DATE <= day),
gaps AS (SELECT *, lead(ORDER_DATE) OVER (PARTITION BY CUSTOMER_ID ORDER BY ORDER_DATE) AS next FROM days),
lives AS (
  SELECT CUSTOMER_ID, min(ORDER_DATE) AS first, min(ORDER_DATE + 90) FILTER (next IS NULL OR next > ORDER_DATE + 90) AS loss
  FROM gaps GROUP BY CUSTOMER_ID
),
ended AS (
  SELECT date_trunc('month', SIGNUP_DATE)::DATE AS cohort_month, least(loss, day) - first AS days, loss <= day AS lost
  FROM lives JOIN cur_customers USING (CUSTOMER_ID), last_day
),
steps AS (
  SELECT e.cohort_month, e.days, (SELECT count(*) FROM ended a WHERE a.cohort_month = e.cohort_month AND a.days >= e.days) AS at_risk,
         count(*) AS lost
  FROM ended e WHERE e.lost GROUP BY ALL
)
SELECT cohort_month, days, at_risk, lost, product(1 - lost / at_risk) OVER (PARTITION BY cohort_month ORDER BY days) AS survival FROM steps
