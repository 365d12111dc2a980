-- uses: valid_reviews, deliveries
SELECT
    *,
    1 + (delay_days > -8)::INT + (delay_days >= 0)::INT + (delay_days > 0)::INT + (delay_days >= 8)::INT AS delay_bin
FROM valid_reviews
JOIN deliveries USING (order_id)
WHERE delay_days IS NOT NULL
