-- Lower-cased tokens without stop words.
WITH tokens AS (
    SELECT review_id, review_score, unnest(toks) AS word, unnest(range(len(toks))) AS pos
    FROM (SELECT review_id, review_score,
                 regexp_extract_all(lower(review_comment_message), '{token_pattern}') AS toks
          FROM order_reviews
          WHERE review_comment_message IS NOT NULL)
),
clean AS (
    SELECT * FROM tokens WHERE word NOT IN ({removed_words})
)
SELECT review_id, word FROM clean
