-- Sales by month, buyer state and product category, with all subtotals.
WITH sold AS (
    SELECT i.order_id, i.price, i.freight_value, c.customer_state, p.product_category_name,
           date_trunc('month', o.order_purchase_timestamp) AS month
    FROM order_items i
    LEFT JOIN market_orders o ON o.order_id = i.order_id
    LEFT JOIN order_customers c ON c.customer_id = o.customer_id
    LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT grouping(month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state, grouping(product_category_name) = 0 AS by_category,
       CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month, customer_state, product_category_name,
       count(DISTINCT order_id) AS nb_orders, count(*) AS nb_items,
       CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS items_value,
       CAST(sum(CAST(freight_value AS DECIMAL(18, 2))) AS DOUBLE) AS freight_value
FROM sold
GROUP BY CUBE (sold.month, customer_state, product_category_name)
