-- Nine-figure late versus on-time panel over the plain fact rows.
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
),
sums AS (
    SELECT 
        count(*) FILTER (WHERE status = 'late') AS nb_late,
        count(*) FILTER (WHERE status = 'on_time') AS nb_on_time,
        avg(review_score) FILTER (WHERE status = 'late') AS rl,
        avg(review_score) FILTER (WHERE status = 'on_time') AS ro,
        avg(day_delivered_carrier) FILTER (WHERE status = 'late') AS dl,
        avg(day_delivered_carrier) FILTER (WHERE status = 'on_time') AS dOn
    FROM classified
    
),
rounded AS (
    SELECT  nb_late, nb_on_time,
        round_even((CAST(nb_late AS DOUBLE) / nullif(nb_late + nb_on_time, 0) * 100) * 100, 0) / 100 AS pct_late,
        round_even((rl) * 100, 0) / 100 AS avg_review_late,
        round_even((ro) * 100, 0) / 100 AS avg_review_on_time,
        round_even((dl) * 100, 0) / 100 AS avg_days_late,
        round_even((dOn) * 100, 0) / 100 AS avg_days_on_time
    FROM sums
)
SELECT 
    CAST(nb_late AS BIGINT) AS nb_late, CAST(nb_on_time AS BIGINT) AS nb_on_time, pct_late,
    avg_review_late, avg_review_on_time, avg_days_late, avg_days_on_time,
    round_even((avg_review_late / nullif(avg_review_on_time, 0) * 100 - 100) * 100, 0) / 100 AS review_change_pct,
    round_even((avg_days_late / nullif(avg_days_on_time, 0) * 100 - 100) * 100, 0) / 100 AS days_change_pct
FROM rounded
