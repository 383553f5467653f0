FROM clean_customers
