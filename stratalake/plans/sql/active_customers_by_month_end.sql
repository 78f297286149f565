, l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM cust_lines),
m AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(FIRST_NAME_TEXT) OVER w IS DISTINCT FROM FIRST_NAME_TEXT OR lag(LAST_NAME_TEXT) OVER w IS DISTINCT FROM LAST_NAME_TEXT OR lag(EMAIL_TEXT) OVER w IS DISTINCT FROM EMAIL_TEXT OR lag(COUNTRY_TEXT) OVER w IS DISTINCT FROM COUNTRY_TEXT OR lag(SIGNUP_DATE_TEXT) OVER w IS DISTINCT FROM SIGNUP_DATE_TEXT OR lag(STATUS_TEXT) OVER w IS DISTINCT FROM STATUS_TEXT THEN 1 ELSE 0 END AS st
      FROM l WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY landed_at, batch_id, line_no)),
v AS (SELECT *, row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY landed_at, batch_id, line_no)::INTEGER AS version,
             lead(landed_at) OVER (PARTITION BY CUSTOMER_ID ORDER BY landed_at, batch_id, line_no) AS valid_to FROM m WHERE st = 1),
hist AS (SELECT CUSTOMER_ID, version, FIRST_NAME, LAST_NAME, EMAIL, COUNTRY, SIGNUP_DATE, STATUS, landed_at AS valid_from, valid_to,
                valid_to IS NULL AS is_current FROM v)
, me AS (SELECT (unnest(generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH)) - INTERVAL 1 DAY)::DATE AS month_end)
SELECT me.month_end, upper(regexp_replace(h.COUNTRY, '^\s+|\s+$', '', 'g')) AS COUNTRY, count(*) AS active_customers
FROM me JOIN hist h ON h.valid_from < (me.month_end + 1)::TIMESTAMP AND (h.valid_to IS NULL OR h.valid_to >= (me.month_end + 1)::TIMESTAMP)
WHERE upper(regexp_replace(h.STATUS, '^\s+|\s+$', '', 'g')) = 'ACTIVE' GROUP BY ALL
