-- Calendar days from purchase to each milestone, per order.
WITH days AS (
    SELECT *,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_carrier_date AS DATE)) AS INTEGER) AS day_delivered_carrier,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS day_delivered_customer,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS day_estimated_delivery
    FROM market_orders
)
SELECT order_id, day_delivered_carrier, day_delivered_customer, day_estimated_delivery FROM days
