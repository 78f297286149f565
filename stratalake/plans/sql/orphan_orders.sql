SELECT * FROM cur_orders o WHERE NOT EXISTS (SELECT 1 FROM cur_customers c WHERE c.CUSTOMER_ID = o.CUSTOMER_ID)
