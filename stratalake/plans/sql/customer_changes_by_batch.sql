, pf AS (SELECT CUSTOMER_ID, batch_id, landed_at, FIRST_NAME_TEXT, LAST_NAME_TEXT, EMAIL_TEXT, COUNTRY_TEXT, SIGNUP_DATE_TEXT, STATUS_TEXT FROM cust_lines
  QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID, batch_id ORDER BY line_no DESC) = 1),
cmp AS (SELECT *, lag(FIRST_NAME_TEXT) OVER w AS p_FIRST_NAME_TEXT, lag(LAST_NAME_TEXT) OVER w AS p_LAST_NAME_TEXT, lag(EMAIL_TEXT) OVER w AS p_EMAIL_TEXT, lag(COUNTRY_TEXT) OVER w AS p_COUNTRY_TEXT, lag(SIGNUP_DATE_TEXT) OVER w AS p_SIGNUP_DATE_TEXT, lag(STATUS_TEXT) OVER w AS p_STATUS_TEXT, row_number() OVER w AS k FROM pf
  WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY landed_at, batch_id))
SELECT batch_id, landed_at, count(*) FILTER (WHERE k = 1) AS new_customers,
  count(*) FILTER (WHERE k > 1 AND (p_FIRST_NAME_TEXT IS DISTINCT FROM FIRST_NAME_TEXT OR p_LAST_NAME_TEXT IS DISTINCT FROM LAST_NAME_TEXT OR p_EMAIL_TEXT IS DISTINCT FROM EMAIL_TEXT OR p_COUNTRY_TEXT IS DISTINCT FROM COUNTRY_TEXT OR p_SIGNUP_DATE_TEXT IS DISTINCT FROM SIGNUP_DATE_TEXT OR p_STATUS_TEXT IS DISTINCT FROM STATUS_TEXT)) AS changed_customers,
  count(*) FILTER (WHERE k > 1 AND NOT (p_FIRST_NAME_TEXT IS DISTINCT FROM FIRST_NAME_TEXT OR p_LAST_NAME_TEXT IS DISTINCT FROM LAST_NAME_TEXT OR p_EMAIL_TEXT IS DISTINCT FROM EMAIL_TEXT OR p_COUNTRY_TEXT IS DISTINCT FROM COUNTRY_TEXT OR p_SIGNUP_DATE_TEXT IS DISTINCT FROM SIGNUP_DATE_TEXT OR p_STATUS_TEXT IS DISTINCT FROM STATUS_TEXT)) AS unchanged_customers
FROM cmp GROUP BY batch_id, landed_at
