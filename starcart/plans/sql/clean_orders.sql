FROM clean_orders
