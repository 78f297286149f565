SELECT
  (SELECT count(*) FROM cur_orders) AS orders,
  (SELECT count(*) FROM cur_orders WHERE CUSTOMER_ID IN (SELECT CUSTOMER_ID FROM cur_customers)) AS orders_with_customer,
  (SELECT count(*) FROM cur_orders WHERE CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM cur_customers)) AS orphan_orders,
  (SELECT count(*) FROM cur_customers) AS customers,
  (SELECT count(*) FROM cur_customers WHERE CUSTOMER_ID IN (SELECT CUSTOMER_ID FROM cur_orders)) AS customers_with_orders,
  (SELECT count(*) FROM cur_customers WHERE CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM cur_orders)) AS customers_without_orders
