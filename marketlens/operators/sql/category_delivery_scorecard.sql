-- Per product category: distinct orders, their classes, late share and mean review.
WITH days AS (
    SELECT *,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS day_delivered_customer,
        CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS day_estimated_delivery
    FROM market_orders
),
classified AS (
    SELECT order_id,
        CASE WHEN day_estimated_delivery < day_delivered_customer THEN 'late'
             WHEN day_estimated_delivery >= day_delivered_customer THEN 'on_time' END AS status
    FROM days
),
pairs AS (
    SELECT DISTINCT i.order_id, p.product_category_name
    FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
),
counted AS (
    SELECT p.product_category_name, count(*) AS nb_orders,
           count(*) FILTER (WHERE c.status = 'late') AS nb_late,
           count(*) FILTER (WHERE c.status = 'on_time') AS nb_on_time
    FROM pairs p LEFT JOIN classified c ON p.order_id = c.order_id
    GROUP BY 1
),
scored AS (
    SELECT p.product_category_name, avg(r.review_score) AS avg_review
    FROM pairs p JOIN order_reviews r ON p.order_id = r.order_id
    GROUP BY 1
),
names AS (
    SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
    FROM category_names GROUP BY 1
)
SELECT k.product_category_name, n.product_category_name_english, k.nb_orders, k.nb_late, k.nb_on_time,
       round_even((CAST(k.nb_late AS DOUBLE) / nullif(k.nb_late + k.nb_on_time, 0) * 100) * 100, 0) / 100 AS pct_late,
       s.avg_review
FROM counted k
LEFT JOIN scored s ON k.product_category_name IS NOT DISTINCT FROM s.product_category_name
LEFT JOIN names n ON k.product_category_name = n.product_category_name
