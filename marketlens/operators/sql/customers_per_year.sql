-- Distinct buying persons per purchase year.
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       count(DISTINCT c.customer_unique_id) AS nb_customers
FROM market_orders o
LEFT JOIN order_customers c ON o.customer_id = c.customer_id
GROUP BY 1
