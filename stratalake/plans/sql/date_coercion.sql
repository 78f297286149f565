SELECT entity, batch_id, line_no, text, CASE WHEN regexp_full_match(trim(text, ' ' || chr(9) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(text, ' ' || chr(9) || chr(13)), '%Y-%m-%d')::DATE END AS value FROM (
  SELECT 'orders' AS entity, batch_id, line_no, order_date AS text FROM order_feed
  UNION ALL SELECT 'customers', batch_id, line_no, signup_date FROM customer_feed)
