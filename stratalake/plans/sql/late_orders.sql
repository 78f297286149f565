SELECT ORDER_ID, ORDER_DATE, batch_id, landed_at, (landed_at::DATE - ORDER_DATE)::INTEGER AS days_late FROM ord_lines
QUALIFY row_number() OVER (PARTITION BY ORDER_ID ORDER BY landed_at, batch_id, line_no) = 1 AND days_late > 7
