-- uses: valid_reviews, deliveries
SELECT review_id, order_id, review_score, delay_days, is_negative
FROM valid_reviews
JOIN deliveries USING (order_id)
