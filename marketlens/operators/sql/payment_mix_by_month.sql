-- Per purchase month and payment type: orders, payments, value, value share and mean instalments.
WITH paid AS (
    SELECT p.order_id, p.payment_type, p.payment_installments,
           CAST(p.payment_value AS DECIMAL(18, 2)) AS value,
           CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
           CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month
    FROM order_payments p
    JOIN market_orders o ON p.order_id = o.order_id
),
mix AS (
    SELECT year, month, payment_type,
           count(DISTINCT order_id) AS nb_orders, count(*) AS nb_payments,
           sum(value) AS total_value, avg(payment_installments) AS avg_installments
    FROM paid
    GROUP BY 1, 2, 3
)
SELECT year, month, payment_type, nb_orders, nb_payments,
       CAST(total_value AS DOUBLE) AS total_value,
       round_even(CAST(total_value AS DOUBLE) / nullif(CAST(sum(total_value) OVER (PARTITION BY year, month) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS value_share_pct,
       avg_installments
FROM mix
