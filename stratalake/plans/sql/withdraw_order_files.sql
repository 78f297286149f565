, withdrawn AS (
  SELECT batch_id FROM batches
  WHERE accepted AND entity = 'orders' AND landed_at::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
),
left_over AS (
  SELECT ORDER_ID, CUSTOMER_ID, ORDER_DATE, AMOUNT, upper(regexp_replace(STATUS, '^\s+|\s+$', '', 'g')) AS STATUS
  FROM ord_lines WHERE batch_id NOT IN (SELECT batch_id FROM withdrawn)
  QUALIFY row_number() OVER (PARTITION BY ORDER_ID ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1
)
SELECT 'removed' AS change, * FROM cur_orders WHERE ORDER_ID NOT IN (SELECT ORDER_ID FROM left_over)
UNION ALL
SELECT 'restored', * FROM (SELECT * FROM left_over EXCEPT SELECT * FROM cur_orders)
