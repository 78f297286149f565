SELECT date_trunc('month', ORDER_DATE)::DATE AS month, count(*) AS orders,
  count(*) FILTER (WHERE STATUS = 'CANCELLED') AS cancelled, count(*) FILTER (WHERE STATUS = 'REFUNDED') AS refunded,
  (count(*) FILTER (WHERE STATUS = 'CANCELLED') + count(*) FILTER (WHERE STATUS = 'REFUNDED')) / count(*) AS lost_rate
FROM cur_orders GROUP BY 1
