-- Unrounded mean days to carrier handover per class.
WITH facts AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           o.order_approved_at, o.order_delivered_carrier_date,
           o.order_delivered_customer_date, o.order_estimated_delivery_date,
           c.customer_unique_id, c.customer_zip_code_prefix AS zip_code_prefix_id,
           c.customer_city, c.customer_state,
           r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
           r.review_creation_date, r.review_answer_timestamp
    FROM market_orders o
    LEFT JOIN order_customers c ON o.customer_id = c.customer_id
    LEFT JOIN order_reviews r ON o.order_id = r.order_id
),
days AS (
    SELECT *,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_carrier_date AS DATE)) AS INTEGER) AS day_delivered_carrier,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS day_delivered_customer,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS day_estimated_delivery
    FROM facts
),
classified AS (
    SELECT *,
        CASE WHEN day_estimated_delivery < day_delivered_customer THEN 'late'
             WHEN day_estimated_delivery >= day_delivered_customer THEN 'on_time' END AS status
    FROM days
)
SELECT avg(day_delivered_carrier) FILTER (WHERE status = 'late') AS avg_days_late,
       avg(day_delivered_carrier) FILTER (WHERE status = 'on_time') AS avg_days_on_time
FROM classified
