, placed AS (
  SELECT *, count(*) OVER (PARTITION BY CUSTOMER_ID ORDER BY AMOUNT) AS at_most, count(*) OVER (PARTITION BY CUSTOMER_ID) AS n FROM cur_orders
),
quartiles AS (
  SELECT CUSTOMER_ID, min(AMOUNT) FILTER (at_most * 4 >= n) AS q1, min(AMOUNT) FILTER (at_most * 4 >= n * 3) AS q3
  FROM placed WHERE n >= 4 GROUP BY CUSTOMER_ID
)
SELECT ORDER_ID, o.CUSTOMER_ID, ORDER_DATE, AMOUNT, STATUS, q1, q3,
       CASE WHEN AMOUNT::DOUBLE < 4 * q1::DOUBLE - 3 * q3::DOUBLE THEN 'below'
            WHEN AMOUNT::DOUBLE > 4 * q3::DOUBLE - 3 * q1::DOUBLE THEN 'above' END AS direction
FROM cur_orders o JOIN quartiles q ON o.CUSTOMER_ID = q.CUSTOMER_ID WHERE direction IS NOT NULL
