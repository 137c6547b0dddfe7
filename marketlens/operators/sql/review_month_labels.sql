-- Survey month label of each review row.
SELECT review_id, order_id,
       coalesce(strftime(review_creation_date, '%b-%Y'), 'N/A-') AS label
FROM order_reviews
