-- Days from survey sent to answer per survey month and score, and the share answered after 30 days.
WITH answered AS (
    SELECT CAST(year(review_creation_date) AS INTEGER) AS year,
           CAST(month(review_creation_date) AS INTEGER) AS month,
           review_score,
           CAST(date_diff('day', CAST(review_creation_date AS DATE),
                          CAST(review_answer_timestamp AS DATE)) AS INTEGER) AS days
    FROM order_reviews
    WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
)
SELECT year, month, review_score, count(*) AS nb_reviews, avg(days) AS avg_answer_days,
       round_even((CAST(count(*) FILTER (WHERE days > 30) AS DOUBLE) / count(*) * 100) * 100, 0) / 100
           AS pct_over_30_days
FROM answered
GROUP BY 1, 2, 3
