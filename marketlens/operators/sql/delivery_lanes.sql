-- Per seller-state to buyer-state lane: orders, their classes, late share and mean days to delivery.
WITH days AS (
    SELECT *,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS day_delivered_customer,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS day_estimated_delivery
    FROM market_orders
),
classified AS (
    SELECT order_id, customer_id, day_delivered_customer,
        CASE WHEN day_estimated_delivery < day_delivered_customer THEN 'late'
             WHEN day_estimated_delivery >= day_delivered_customer THEN 'on_time' END AS status
    FROM days
),
lanes AS (
    SELECT DISTINCT i.order_id, s.seller_state
    FROM order_items i LEFT JOIN sellers s ON i.seller_id = s.seller_id
)
SELECT l.seller_state, c.customer_state, count(*) AS nb_orders,
       count(*) FILTER (WHERE k.status = 'late') AS nb_late,
       count(*) FILTER (WHERE k.status = 'on_time') AS nb_on_time,
       round_even((CAST(count(*) FILTER (WHERE k.status = 'late') AS DOUBLE)
                   / nullif(count(k.status), 0) * 100) * 100, 0) / 100 AS pct_late,
       avg(k.day_delivered_customer) AS avg_delivery_days
FROM lanes l
LEFT JOIN classified k ON l.order_id = k.order_id
LEFT JOIN order_customers c ON k.customer_id = c.customer_id
GROUP BY 1, 2
