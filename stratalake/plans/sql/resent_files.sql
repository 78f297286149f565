, fd AS (SELECT file_name, batch_id AS first_batch_id, landed_at AS first_landed_at FROM batches WHERE first_delivery),
rs AS (SELECT b.batch_id, b.entity, b.file_name, b.landed_at, fd.first_batch_id, fd.first_landed_at
       FROM batches b JOIN fd USING (file_name) WHERE NOT b.first_delivery),
content AS (
  SELECT batch_id, count(*) AS n, string_agg(k, chr(2) ORDER BY k) AS body
  FROM (SELECT batch_id, concat_ws(chr(1), coalesce(line_no::VARCHAR, chr(0)), coalesce(customer_id::VARCHAR, chr(0)), coalesce(first_name::VARCHAR, chr(0)), coalesce(last_name::VARCHAR, chr(0)), coalesce(email::VARCHAR, chr(0)), coalesce(country::VARCHAR, chr(0)), coalesce(signup_date::VARCHAR, chr(0)), coalesce(status::VARCHAR, chr(0))) AS k FROM customer_feed UNION ALL SELECT batch_id, concat_ws(chr(1), coalesce(line_no::VARCHAR, chr(0)), coalesce(order_id::VARCHAR, chr(0)), coalesce(customer_id::VARCHAR, chr(0)), coalesce(order_date::VARCHAR, chr(0)), coalesce(amount::VARCHAR, chr(0)), coalesce(status::VARCHAR, chr(0))) AS k FROM order_feed)
  GROUP BY batch_id)
SELECT rs.batch_id, rs.entity, rs.file_name, rs.landed_at, rs.first_batch_id, rs.first_landed_at,
  coalesce(a.n, 0) AS line_count, coalesce(a.body, '') = coalesce(f.body, '') AS same_content
FROM rs LEFT JOIN content a ON a.batch_id = rs.batch_id LEFT JOIN content f ON f.batch_id = rs.first_batch_id
