-- Rows of each table whose reference to another is missing or points nowhere.
SELECT 'market_orders' AS source_table, 'customer_id' AS source_column, count(*) AS nb_rows, count(*) FILTER (customer_id IS NULL) AS nb_null,
       count(*) FILTER (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM order_customers WHERE customer_id IS NOT NULL)) AS nb_unmatched FROM market_orders
UNION ALL
SELECT 'order_reviews' AS source_table, 'order_id' AS source_column, count(*) AS nb_rows, count(*) FILTER (order_id IS NULL) AS nb_null,
       count(*) FILTER (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS nb_unmatched FROM order_reviews
UNION ALL
SELECT 'order_items' AS source_table, 'order_id' AS source_column, count(*) AS nb_rows, count(*) FILTER (order_id IS NULL) AS nb_null,
       count(*) FILTER (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS nb_unmatched FROM order_items
UNION ALL
SELECT 'order_payments' AS source_table, 'order_id' AS source_column, count(*) AS nb_rows, count(*) FILTER (order_id IS NULL) AS nb_null,
       count(*) FILTER (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS nb_unmatched FROM order_payments
UNION ALL
SELECT 'order_items' AS source_table, 'product_id' AS source_column, count(*) AS nb_rows, count(*) FILTER (product_id IS NULL) AS nb_null,
       count(*) FILTER (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS nb_unmatched FROM order_items
UNION ALL
SELECT 'order_items' AS source_table, 'seller_id' AS source_column, count(*) AS nb_rows, count(*) FILTER (seller_id IS NULL) AS nb_null,
       count(*) FILTER (seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS nb_unmatched FROM order_items
UNION ALL
SELECT 'products' AS source_table, 'product_category_name' AS source_column, count(*) AS nb_rows, count(*) FILTER (product_category_name IS NULL) AS nb_null,
       count(*) FILTER (product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL)) AS nb_unmatched FROM products
UNION ALL
SELECT 'order_customers' AS source_table, 'customer_zip_code_prefix' AS source_column, count(*) AS nb_rows, count(*) FILTER (customer_zip_code_prefix IS NULL) AS nb_null,
       count(*) FILTER (customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS nb_unmatched FROM order_customers
UNION ALL
SELECT 'sellers' AS source_table, 'seller_zip_code_prefix' AS source_column, count(*) AS nb_rows, count(*) FILTER (seller_zip_code_prefix IS NULL) AS nb_null,
       count(*) FILTER (seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS nb_unmatched FROM sellers
