SELECT 'customer_feed' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, count(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^\s+|\s+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(customer_id, ' ' || chr(9) || chr(13)) AS DECIMAL(38,0)) END) IS NULL) AS invalid_count, count(DISTINCT customer_id) AS distinct_count FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'first_name' AS column_name, count(*) AS row_count, count(*) - count(first_name) AS null_count, count(*) FILTER (WHERE first_name IS NOT NULL AND regexp_replace(first_name, '^\s+|\s+$', '', 'g') = '') AS blank_count, NULL::BIGINT AS invalid_count, count(DISTINCT first_name) AS distinct_count FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'last_name' AS column_name, count(*) AS row_count, count(*) - count(last_name) AS null_count, count(*) FILTER (WHERE last_name IS NOT NULL AND regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '') AS blank_count, NULL::BIGINT AS invalid_count, count(DISTINCT last_name) AS distinct_count FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) - count(email) AS null_count, count(*) FILTER (WHERE email IS NOT NULL AND regexp_replace(email, '^\s+|\s+$', '', 'g') = '') AS blank_count, NULL::BIGINT AS invalid_count, count(DISTINCT email) AS distinct_count FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, count(*) FILTER (WHERE country IS NOT NULL AND regexp_replace(country, '^\s+|\s+$', '', 'g') = '') AS blank_count, NULL::BIGINT AS invalid_count, count(DISTINCT country) AS distinct_count FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'signup_date' AS column_name, count(*) AS row_count, count(*) - count(signup_date) AS null_count, count(*) FILTER (WHERE signup_date IS NOT NULL AND regexp_replace(signup_date, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) FILTER (WHERE signup_date IS NOT NULL AND regexp_replace(signup_date, '^\s+|\s+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(trim(signup_date, ' ' || chr(9) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(signup_date, ' ' || chr(9) || chr(13)), '%Y-%m-%d')::DATE END) IS NULL) AS invalid_count, count(DISTINCT signup_date) AS distinct_count FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(*) FILTER (WHERE status IS NOT NULL AND regexp_replace(status, '^\s+|\s+$', '', 'g') = '') AS blank_count, NULL::BIGINT AS invalid_count, count(DISTINCT status) AS distinct_count FROM customer_feed
UNION ALL SELECT 'order_feed' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_replace(order_id, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_replace(order_id, '^\s+|\s+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(trim(order_id, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(order_id, ' ' || chr(9) || chr(13)) AS DECIMAL(38,0)) END) IS NULL) AS invalid_count, count(DISTINCT order_id) AS distinct_count FROM order_feed
UNION ALL SELECT 'order_feed' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, count(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^\s+|\s+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(customer_id, ' ' || chr(9) || chr(13)) AS DECIMAL(38,0)) END) IS NULL) AS invalid_count, count(DISTINCT customer_id) AS distinct_count FROM order_feed
UNION ALL SELECT 'order_feed' AS table_name, 'order_date' AS column_name, count(*) AS row_count, count(*) - count(order_date) AS null_count, count(*) FILTER (WHERE order_date IS NOT NULL AND regexp_replace(order_date, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) FILTER (WHERE order_date IS NOT NULL AND regexp_replace(order_date, '^\s+|\s+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(trim(order_date, ' ' || chr(9) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(order_date, ' ' || chr(9) || chr(13)), '%Y-%m-%d')::DATE END) IS NULL) AS invalid_count, count(DISTINCT order_date) AS distinct_count FROM order_feed
UNION ALL SELECT 'order_feed' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) - count(amount) AS null_count, count(*) FILTER (WHERE amount IS NOT NULL AND regexp_replace(amount, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) FILTER (WHERE amount IS NOT NULL AND regexp_replace(amount, '^\s+|\s+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(trim(amount, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(amount, ' ' || chr(9) || chr(13)) AS DECIMAL(38,0)) END) IS NULL) AS invalid_count, count(DISTINCT amount) AS distinct_count FROM order_feed
UNION ALL SELECT 'order_feed' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(*) FILTER (WHERE status IS NOT NULL AND regexp_replace(status, '^\s+|\s+$', '', 'g') = '') AS blank_count, NULL::BIGINT AS invalid_count, count(DISTINCT status) AS distinct_count FROM order_feed
