SELECT DISTINCT review_id, order_id, review_score::INT AS review_score, review_score IN (1, 2) AS is_negative
FROM order_reviews
WHERE review_score IN (1, 2, 3, 4, 5)
