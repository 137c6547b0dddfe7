WITH sold AS (
    SELECT DISTINCT seller_id, order_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS arrived, order_estimated_delivery_date AS promised
    FROM order_items JOIN market_orders USING (order_id)
), record AS (
    SELECT s.order_id, s.seller_id, count(e.order_id) AS nb_orders,
           count(*) FILTER (e.arrived < s.bought) AS nb_delivered,
           count(*) FILTER (e.arrived < s.bought AND e.arrived::date > e.promised::date) AS nb_late
    FROM sold s LEFT JOIN sold e ON e.seller_id = s.seller_id AND e.bought < s.bought
    GROUP BY ALL
), answers AS (
    SELECT DISTINCT review_id, order_id, review_score, review_answer_timestamp AS answered FROM order_reviews
), scores AS (
    SELECT s.order_id, s.seller_id, count(*) AS nb_reviews, avg(review_score) AS avg_review
    FROM sold s JOIN sold e ON e.seller_id = s.seller_id AND e.bought < s.bought
    JOIN answers a ON a.order_id = e.order_id AND answered < s.bought
    GROUP BY ALL
)
SELECT order_id, seller_id, nb_orders, nb_delivered, nb_late, coalesce(nb_reviews, 0) AS nb_reviews, avg_review
FROM record LEFT JOIN scores USING (order_id, seller_id)
