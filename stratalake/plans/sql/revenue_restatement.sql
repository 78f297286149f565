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
)
SELECT m.*, CASE WHEN m.close_month <> m.order_month THEN m.revenue - coalesce(p.revenue, 0) END AS change
FROM months m LEFT JOIN months p ON p.order_month = m.order_month AND p.close_month = m.close_month - INTERVAL 1 MONTH
