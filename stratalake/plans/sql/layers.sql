-- Shared layers for the reference queries (DuckDB): header verdicts, typed lines,
-- loaded lines and the current customer and order tables.
WITH _b AS (
  SELECT *,
    list_transform(string_split(regexp_replace(header, chr(13) || '$', ''), ','), lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS _names,
    CASE entity WHEN 'customers' THEN ['CUSTOMER_ID', 'FIRST_NAME', 'LAST_NAME', 'EMAIL', 'COUNTRY', 'SIGNUP_DATE', 'STATUS'] WHEN 'orders' THEN ['ORDER_ID', 'CUSTOMER_ID', 'ORDER_DATE', 'AMOUNT', 'STATUS'] END AS _req,
    row_number() OVER (PARTITION BY file_name ORDER BY landed_at, batch_id) = 1 AS first_delivery
  FROM feed_batches
),
_a AS (
  SELECT *, coalesce(list_filter(_req, lambda r: NOT list_contains(_names, r)), []) AS missing_columns,
         list_filter(_names, lambda h: NOT list_contains(_req, h)) AS extra_columns
  FROM _b
),
batches AS (
  SELECT *, _req IS NOT NULL AND len(missing_columns) = 0 AND first_delivery AS accepted FROM _a
),
cust_typed AS (
  SELECT f.batch_id, f.line_no, b.landed_at, b.first_delivery, b.accepted, CASE WHEN regexp_full_match(trim(f.customer_id, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(f.customer_id, ' ' || chr(9) || chr(13)) AS DECIMAL(38,0)) END AS CUSTOMER_ID, f.customer_id AS CUSTOMER_ID_TEXT, f.first_name AS FIRST_NAME, f.first_name AS FIRST_NAME_TEXT, f.last_name AS LAST_NAME, f.last_name AS LAST_NAME_TEXT, f.email AS EMAIL, f.email AS EMAIL_TEXT, f.country AS COUNTRY, f.country AS COUNTRY_TEXT, CASE WHEN regexp_full_match(trim(f.signup_date, ' ' || chr(9) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(f.signup_date, ' ' || chr(9) || chr(13)), '%Y-%m-%d')::DATE END AS SIGNUP_DATE, f.signup_date AS SIGNUP_DATE_TEXT, f.status AS STATUS, f.status AS STATUS_TEXT
  FROM customer_feed f JOIN batches b ON f.batch_id = b.batch_id AND b.entity = 'customers'
),
ord_typed AS (
  SELECT f.batch_id, f.line_no, b.landed_at, b.first_delivery, b.accepted, CASE WHEN regexp_full_match(trim(f.order_id, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(f.order_id, ' ' || chr(9) || chr(13)) AS DECIMAL(38,0)) END AS ORDER_ID, f.order_id AS ORDER_ID_TEXT, CASE WHEN regexp_full_match(trim(f.customer_id, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(f.customer_id, ' ' || chr(9) || chr(13)) AS DECIMAL(38,0)) END AS CUSTOMER_ID, f.customer_id AS CUSTOMER_ID_TEXT, CASE WHEN regexp_full_match(trim(f.order_date, ' ' || chr(9) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(f.order_date, ' ' || chr(9) || chr(13)), '%Y-%m-%d')::DATE END AS ORDER_DATE, f.order_date AS ORDER_DATE_TEXT, CASE WHEN regexp_full_match(trim(f.amount, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(f.amount, ' ' || chr(9) || chr(13)) AS DECIMAL(38,0)) END AS AMOUNT, f.amount AS AMOUNT_TEXT, f.status AS STATUS, f.status AS STATUS_TEXT
  FROM order_feed f JOIN batches b ON f.batch_id = b.batch_id AND b.entity = 'orders'
),
cust_lines AS (SELECT * FROM cust_typed WHERE accepted AND CUSTOMER_ID IS NOT NULL AND SIGNUP_DATE IS NOT NULL),
ord_lines AS (
  SELECT * FROM ord_typed
  WHERE accepted AND ORDER_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL AND ORDER_DATE IS NOT NULL AND AMOUNT IS NOT NULL
),
cur_customers AS (
  SELECT CUSTOMER_ID, FIRST_NAME, LAST_NAME, EMAIL, upper(regexp_replace(COUNTRY, '^\s+|\s+$', '', 'g')) AS COUNTRY, SIGNUP_DATE, upper(regexp_replace(STATUS, '^\s+|\s+$', '', 'g')) AS STATUS
  FROM cust_lines
  QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1
),
cur_orders AS (
  SELECT ORDER_ID, CUSTOMER_ID, ORDER_DATE, AMOUNT, upper(regexp_replace(STATUS, '^\s+|\s+$', '', 'g')) AS STATUS
  FROM ord_lines
  QUALIFY row_number() OVER (PARTITION BY ORDER_ID ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1
),
done AS (SELECT * FROM cur_orders WHERE STATUS = 'COMPLETED'),
known_done AS (SELECT o.*, c.COUNTRY FROM done o JOIN cur_customers c USING (CUSTOMER_ID))
