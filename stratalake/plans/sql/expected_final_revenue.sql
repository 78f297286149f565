, closes AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS close_month),
known AS (
  SELECT close_month, date_trunc('month', ORDER_DATE)::DATE AS order_month, AMOUNT,
         upper(regexp_replace(STATUS, '^\s+|\s+$', '', 'g')) = 'COMPLETED' AND AMOUNT BETWEEN 100 AND 5000 AS counts
  FROM closes JOIN ord_lines ON landed_at < close_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY close_month, ORDER_ID ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1
),
months AS (
  SELECT order_month, close_month, count(*) FILTER (counts) AS orders, coalesce(sum(AMOUNT) FILTER (counts), 0) AS revenue
  FROM known WHERE close_month >= order_month GROUP BY ALL
),
aged AS (SELECT order_month, close_month, revenue, date_diff('month', order_month, close_month) AS age FROM months),
growth AS (
  SELECT a.age, CASE WHEN sum(a.revenue) = 0 THEN 1 ELSE sum(b.revenue) / sum(a.revenue) END AS g
  FROM aged a JOIN aged b ON a.order_month = b.order_month AND b.age = a.age + 1 GROUP BY a.age
)
SELECT order_month, revenue AS known_revenue,
       revenue * coalesce((SELECT product(g) FROM growth WHERE growth.age BETWEEN aged.age AND 22), 1) AS expected_revenue
FROM aged WHERE close_month = DATE '2024-12-01'
