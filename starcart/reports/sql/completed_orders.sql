FROM clean_orders WHERE COLUMNS(* EXCLUDE (customer_id, order_status)) IS NOT NULL
