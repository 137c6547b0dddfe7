-- The ten most frequent clean words per review score.
WITH tokens AS (
    SELECT review_id, review_score, unnest(toks) AS word, unnest(range(len(toks))) AS pos
    FROM (SELECT review_id, review_score,
                 regexp_extract_all(lower(review_comment_message), '{token_pattern}') AS toks
          FROM order_reviews
          WHERE review_comment_message IS NOT NULL)
),
clean AS (
    SELECT * FROM tokens WHERE word NOT IN ({removed_words})
),
freq AS (
    SELECT review_score, word, count(*) AS frequency FROM clean
    WHERE review_score IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY review_score ORDER BY frequency DESC, word ASC) AS rank
    FROM freq
)
SELECT review_score, CAST(rank AS INTEGER) AS rank, word, frequency FROM ranked WHERE rank <= 10
