"""Business reports on sales, products, sellers, customers, deliveries and reviews."""
