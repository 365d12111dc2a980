-- uses: first_order_reviews, rfm_values
SELECT
    first_review_score,
    count(*) AS n_customers,
    count(*) FILTER (frequency = 1) AS n_one_time,
    count(*) FILTER (frequency > 1) AS n_repeat,
    round(10000 * n_repeat / n_customers) / 100 AS pct_repeat
FROM first_order_reviews
JOIN rfm_values USING (customer_unique_id)
GROUP BY first_review_score
