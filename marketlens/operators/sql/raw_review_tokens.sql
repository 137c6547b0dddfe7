-- Tokens as written, with their position.
WITH tokens AS (
    SELECT review_id, review_score, unnest(toks) AS word, unnest(range(len(toks))) AS pos
    FROM (SELECT review_id, review_score,
                 regexp_extract_all((review_comment_message), '{token_pattern}') AS toks
          FROM order_reviews
          WHERE review_comment_message IS NOT NULL)
)
SELECT review_id, CAST(pos AS INTEGER) AS pos, word FROM tokens
