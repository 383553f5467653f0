SELECT 'customer' AS role, customer_id AS id, customer_zip_code_prefix AS zip_code_prefix,
       customer_city AS city, customer_state AS state
FROM clean_customers
UNION ALL
SELECT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM clean_sellers
