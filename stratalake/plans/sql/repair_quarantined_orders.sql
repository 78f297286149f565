, texts AS (
  SELECT *, trim(AMOUNT_TEXT, ' ' || chr(9) || chr(13)) AS a, trim(ORDER_DATE_TEXT, ' ' || chr(9) || chr(13)) AS d FROM ord_typed
  WHERE accepted AND (ORDER_ID IS NULL OR CUSTOMER_ID IS NULL OR ORDER_DATE IS NULL OR AMOUNT IS NULL)
),
repaired AS (
  SELECT batch_id, line_no, ORDER_ID, CUSTOMER_ID,
         coalesce(ORDER_DATE, CASE WHEN regexp_full_match(d, '\d{4}/\d{2}/\d{2}') THEN try_strptime(d, '%Y/%m/%d')::DATE END) AS ORDER_DATE,
         coalesce(AMOUNT, CASE WHEN regexp_full_match(a, '[+-]?\d{1,3}(,\d{3})+(\.\d*)?') THEN try_cast(replace(a, ',', '') AS DECIMAL(38,0)) END) AS AMOUNT,
         STATUS
  FROM texts
)
SELECT * FROM repaired WHERE ORDER_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL AND ORDER_DATE IS NOT NULL AND AMOUNT IS NOT NULL
