-- Pairs of products in the same order, with their lift over chance.
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS nb_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT product_a, product_b, nb_orders, nb_orders / a.n AS share_a, nb_orders / b.n AS share_b,
       nb_orders * (SELECT count(DISTINCT order_id) FROM order_items) / (a.n * b.n) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
