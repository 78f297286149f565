, act AS (SELECT DISTINCT o.CUSTOMER_ID, date_trunc('month', o.ORDER_DATE)::DATE AS month FROM done o
            WHERE o.CUSTOMER_ID IN (SELECT CUSTOMER_ID FROM cur_customers)),
coh AS (SELECT CUSTOMER_ID, min(month) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month, date_diff('month', coh.cohort_month, act.month)::INTEGER AS month_offset, sz.cohort_size,
  count(*) AS active, count(*) / sz.cohort_size AS retention
FROM act JOIN coh USING (CUSTOMER_ID) JOIN sz USING (cohort_month) GROUP BY 1, 2, 3
