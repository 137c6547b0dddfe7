WITH waits AS (
    SELECT customer_state,
           order_purchase_timestamp::date AS bought,
           CASE WHEN order_delivered_customer_date < DATE '2018-10-01' THEN order_delivered_customer_date::date END AS arrived
    FROM market_orders LEFT JOIN order_customers USING (customer_id)
    WHERE order_purchase_timestamp < DATE '2018-10-01'
      AND order_status NOT IN ('canceled', 'unavailable')
      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
), days AS (
    SELECT DISTINCT customer_state, arrived - bought AS day FROM waits WHERE arrived >= bought
), counts AS (
    SELECT d.customer_state, d.day, count(*) AS nb_waiting, count(*) FILTER (w.arrived - w.bought = d.day) AS nb_delivered
    FROM days d JOIN waits w ON w.customer_state IS NOT DISTINCT FROM d.customer_state
    WHERE w.bought + d.day::int < DATE '2018-10-01' AND (w.arrived IS NULL OR w.arrived - w.bought >= d.day)
    GROUP BY ALL
)
SELECT customer_state, day::int AS day, nb_waiting, nb_delivered,
       product(1 - nb_delivered / nb_waiting) OVER (PARTITION BY customer_state ORDER BY day) AS share_waiting
FROM counts
