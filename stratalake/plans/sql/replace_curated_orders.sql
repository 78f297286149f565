SELECT ORDER_ID, CUSTOMER_ID, ORDER_DATE, AMOUNT, STATUS FROM ord_lines WHERE upper(regexp_replace(STATUS, '^\s+|\s+$', '', 'g')) = 'COMPLETED'
