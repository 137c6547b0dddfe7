-- The 50 most frequent clean words weighted by the top frequency.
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
    SELECT word, count(*) AS frequency FROM clean GROUP BY word
),
top AS (SELECT word, frequency FROM freq ORDER BY frequency DESC, word ASC LIMIT 50)
SELECT word, frequency, frequency / max(frequency) OVER () AS weight FROM top
