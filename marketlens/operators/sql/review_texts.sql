-- Review rows that carry a message.
SELECT review_id, review_comment_message AS text
FROM order_reviews
WHERE review_comment_message IS NOT NULL
