-- Distinct buying persons per buyer state and purchase year.
SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       count(DISTINCT c.customer_unique_id) AS nb_customers
FROM market_orders o
JOIN order_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
