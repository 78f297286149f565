SELECT 'customers' AS entity, batch_id, line_no, count(*) AS copies FROM customer_feed GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'orders', batch_id, line_no, count(*) FROM order_feed GROUP BY ALL HAVING count(*) > 1
