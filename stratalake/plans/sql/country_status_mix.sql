SELECT COUNTRY, STATUS, count(*) AS customers FROM cur_customers GROUP BY ALL
