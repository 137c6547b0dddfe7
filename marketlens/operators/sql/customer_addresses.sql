-- Distinct person and address combinations.
SELECT DISTINCT customer_unique_id, customer_zip_code_prefix AS zip_code_prefix_id,
       customer_city, customer_state
FROM order_customers
