WITH kept AS (
    SELECT order_purchase_timestamp::date AS bought, order_delivered_customer_date::date AS arrived, order_estimated_delivery_date::date AS promised
    FROM market_orders
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)
      AND coalesce(order_delivered_customer_date::date >= order_purchase_timestamp::date, order_purchase_timestamp IS NOT NULL)
), days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::date AS day FROM kept
)
SELECT day,
       count(*) FILTER (bought = day) AS nb_purchased,
       count(*) FILTER (arrived = day) AS nb_delivered,
       count(*) FILTER (arrived IS NULL OR arrived > day) AS nb_open,
       count(*) FILTER ((arrived IS NULL OR arrived > day) AND promised <= day) AS nb_overdue
FROM days JOIN kept ON bought <= day
GROUP BY day
