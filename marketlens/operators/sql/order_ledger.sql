-- One row per order with its buyer, delivery, items, payments and reviews.
SELECT o.order_id, o.order_status, o.order_purchase_timestamp,
       (SELECT min(customer_unique_id) FROM order_customers c WHERE c.customer_id = o.customer_id) AS customer_unique_id,
       (SELECT min(customer_state) FROM order_customers c WHERE c.customer_id = o.customer_id) AS customer_state,
       CASE WHEN order_delivered_customer_date IS NULL THEN NULL
            WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) THEN 'late'
            ELSE 'on_time' END AS delivery,
       coalesce(i.n, 0) AS nb_items, coalesce(i.sellers, 0) AS nb_sellers,
       coalesce(i.price, 0) AS items_cents, coalesce(i.freight, 0) AS freight_cents, coalesce(p.paid, 0) AS paid_cents,
       coalesce(p.paid, 0) - coalesce(i.price, 0) - coalesce(i.freight, 0) AS balance_cents,
       coalesce(r.n, 0) AS nb_reviews, r.score AS avg_review
FROM market_orders o
LEFT JOIN (
    SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS sellers,
           CAST(sum(round(price * 100)) AS BIGINT) AS price, CAST(sum(round(freight_value * 100)) AS BIGINT) AS freight
    FROM order_items GROUP BY order_id
) i ON i.order_id = o.order_id
LEFT JOIN (
    SELECT order_id, CAST(sum(round(payment_value * 100)) AS BIGINT) AS paid FROM order_payments GROUP BY order_id
) p ON p.order_id = o.order_id
LEFT JOIN (
    SELECT order_id, count(*) AS n, avg(review_score) AS score
    FROM (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews) GROUP BY order_id
) r ON r.order_id = o.order_id
