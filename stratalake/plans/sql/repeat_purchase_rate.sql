SELECT COUNTRY, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM (SELECT CUSTOMER_ID, COUNTRY, count(*) AS n FROM known_done GROUP BY ALL) GROUP BY COUNTRY
