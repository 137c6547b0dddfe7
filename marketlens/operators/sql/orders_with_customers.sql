-- Orders left-joined to their buyer rows.
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       c.customer_unique_id, c.customer_zip_code_prefix AS zip_code_prefix_id,
       c.customer_city, c.customer_state
FROM market_orders o
LEFT JOIN order_customers c ON o.customer_id = c.customer_id
