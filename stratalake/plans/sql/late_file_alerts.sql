, firsts AS (
  SELECT batch_id, (landed_at::DATE - ORDER_DATE)::INTEGER AS days_late FROM ord_lines
  QUALIFY row_number() OVER (PARTITION BY ORDER_ID ORDER BY landed_at, batch_id, line_no) = 1
),
files AS (
  SELECT string_split(string_split(file_name, '/')[-1], '_')[1] AS source, batch_id, file_name, landed_at, count(*) AS order_count,
         count(*) FILTER (days_late > 7) AS late_count, max(days_late) AS max_days_late
  FROM firsts JOIN batches USING (batch_id) GROUP BY ALL
)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY late_count DESC, batch_id) AS alert_rank, batch_id, file_name,
       landed_at, order_count, late_count, late_count / order_count AS late_share, max_days_late,
       (SELECT sum(late_count) / sum(order_count) FROM files g WHERE g.source = f.source) AS source_late_share
FROM files f WHERE late_count > 0
