-- uses: customer_first_orders, valid_reviews
SELECT
    customer_unique_id,
    first_order_id,
    count(*) AS n_reviews,
    floor(avg(review_score) + 0.5)::INT AS first_review_score
FROM customer_first_orders
JOIN valid_reviews ON order_id = first_order_id
GROUP BY ALL
