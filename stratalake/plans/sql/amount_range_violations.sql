SELECT *, CASE WHEN AMOUNT < 100 THEN 'below_range' ELSE 'above_range' END AS problem
FROM cur_orders WHERE AMOUNT < 100 OR AMOUNT > 5000
