-- Late, on time or NULL per order.
WITH days AS (
    SELECT *,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_carrier_date AS DATE)) AS INTEGER) AS day_delivered_carrier,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS day_delivered_customer,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS day_estimated_delivery
    FROM market_orders
),
classified AS (
    SELECT *,
        CASE WHEN day_estimated_delivery < day_delivered_customer THEN 'late'
             WHEN day_estimated_delivery >= day_delivered_customer THEN 'on_time' END AS status
    FROM days
)
SELECT order_id, status FROM classified
