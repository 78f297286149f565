, span AS (SELECT min(landed_at) + (max(landed_at) - min(landed_at)) / 2 AS mid FROM batches WHERE entity = 'orders')
SELECT ORDER_ID, CUSTOMER_ID, ORDER_DATE, AMOUNT, STATUS FROM ord_lines, span WHERE landed_at <= span.mid
