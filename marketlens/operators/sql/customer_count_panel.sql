-- Distinct buying persons in 2016, 2017 and 2018.
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       count(DISTINCT c.customer_unique_id) AS nb_customers
FROM market_orders o
LEFT JOIN order_customers c ON o.customer_id = c.customer_id
WHERE year(o.order_purchase_timestamp) IN (2016, 2017, 2018)
GROUP BY 1
