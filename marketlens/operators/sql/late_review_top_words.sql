-- The 20 most frequent clean words in reviews of late deliveries.
WITH late_reviews AS (
    SELECT r.* FROM order_reviews r
    JOIN market_orders o ON r.order_id = o.order_id
    WHERE CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)
),
tokens AS (
    SELECT review_id, review_score, unnest(toks) AS word, unnest(range(len(toks))) AS pos
    FROM (SELECT review_id, review_score,
                 regexp_extract_all(lower(review_comment_message), '{token_pattern}') AS toks
          FROM late_reviews
          WHERE review_comment_message IS NOT NULL)
),
clean AS (
    SELECT * FROM tokens WHERE word NOT IN ({removed_words})
),
freq AS (
    SELECT word, count(*) AS frequency FROM clean GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word ASC) AS INTEGER) AS rank, word, frequency
FROM freq
ORDER BY frequency DESC, word ASC
LIMIT 20
