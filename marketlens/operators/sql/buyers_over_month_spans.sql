WITH bought AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp)::date AS month
    FROM market_orders JOIN order_customers USING (customer_id)
), months AS (SELECT DISTINCT month FROM bought)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT customer_unique_id) AS nb_buyers
FROM months a JOIN months b ON a.month <= b.month
JOIN bought ON bought.month BETWEEN a.month AND b.month
GROUP BY ALL
