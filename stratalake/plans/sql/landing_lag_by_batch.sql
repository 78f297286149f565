SELECT batch_id, landed_at, count(*) AS loaded_rows, min(ORDER_DATE) AS min_order_date, max(ORDER_DATE) AS max_order_date,
  max((landed_at::DATE - ORDER_DATE)::INTEGER) AS max_lag_days, count(*) FILTER (WHERE landed_at::DATE - ORDER_DATE > 7) AS late_rows
FROM ord_lines GROUP BY batch_id, landed_at
