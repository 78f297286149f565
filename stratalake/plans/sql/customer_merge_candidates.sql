, people AS (
  SELECT * FROM cur_customers
  UNION ALL
  SELECT customer_id::DECIMAL(38,0), first_name, last_name, email, country, signup_date, status FROM store_accounts
  WHERE customer_id::DECIMAL(38,0) NOT IN (SELECT CUSTOMER_ID FROM cur_customers)
),
named AS (
  SELECT CUSTOMER_ID, SIGNUP_DATE, lower(regexp_replace(EMAIL, '^\s+|\s+$', '', 'g')) AS e, lower(regexp_replace(FIRST_NAME, '^\s+|\s+$', '', 'g')) AS f, lower(regexp_replace(LAST_NAME, '^\s+|\s+$', '', 'g')) AS l,
         nullif(upper(regexp_replace(COUNTRY, '^\s+|\s+$', '', 'g')), '') AS country
  FROM people
),
candidates AS (
  SELECT CUSTOMER_ID, first_value(CUSTOMER_ID) OVER w AS merge_into,
         coalesce(country = first_value(country) OVER w, false) AS same_country,
         (SIGNUP_DATE - first_value(SIGNUP_DATE) OVER w)::INTEGER AS days_apart
  FROM named WHERE e <> '' AND f <> '' AND l <> ''
  WINDOW w AS (PARTITION BY e, f, l ORDER BY SIGNUP_DATE NULLS LAST, CUSTOMER_ID)
  QUALIFY row_number() OVER w > 1
)
SELECT row_number() OVER (ORDER BY same_country DESC, days_apart NULLS LAST, CUSTOMER_ID) AS merge_rank, * FROM candidates
