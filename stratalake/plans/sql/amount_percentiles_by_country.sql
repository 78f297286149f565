SELECT COUNTRY, count(*) AS orders, min(AMOUNT) AS min_amount,
  min(AMOUNT) FILTER (WHERE cum * 10 >= n * 5) AS p50, min(AMOUNT) FILTER (WHERE cum * 10 >= n * 9) AS p90, max(AMOUNT) AS max_amount
FROM (SELECT COUNTRY, AMOUNT, count(*) OVER (PARTITION BY COUNTRY ORDER BY AMOUNT RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER (PARTITION BY COUNTRY) AS n FROM known_done) GROUP BY COUNTRY
