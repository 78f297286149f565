SELECT batch_id, line_no, column_name, text, CASE WHEN regexp_full_match(trim(text, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(text, ' ' || chr(9) || chr(13)) AS DECIMAL(38,0)) END AS value FROM (
  SELECT batch_id, line_no, 'ORDER_ID' AS column_name, order_id AS text FROM order_feed
  UNION ALL SELECT batch_id, line_no, 'CUSTOMER_ID', customer_id FROM order_feed
  UNION ALL SELECT batch_id, line_no, 'AMOUNT', amount FROM order_feed)
