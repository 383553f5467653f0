FROM fact_orders
