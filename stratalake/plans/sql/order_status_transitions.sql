SELECT p AS from_status, s AS to_status, count(*) AS transitions FROM (
  SELECT upper(regexp_replace(STATUS, '^\s+|\s+$', '', 'g')) AS s, lag(upper(regexp_replace(STATUS, '^\s+|\s+$', '', 'g'))) OVER (PARTITION BY ORDER_ID ORDER BY landed_at, batch_id, line_no) AS p,
         row_number() OVER (PARTITION BY ORDER_ID ORDER BY landed_at, batch_id, line_no) AS rn
  FROM (SELECT DISTINCT ON (batch_id, line_no) * FROM ord_lines))
WHERE rn > 1 AND p IS DISTINCT FROM s GROUP BY ALL
