SELECT * FROM cur_customers
