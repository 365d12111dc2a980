-- uses: valid_reviews, deliveries
SELECT
    seller_id,
    seller_state,
    count(*) AS n_orders,
    count(*) FILTER (delay_days > 0) AS n_late,
    100 * n_late / n_orders AS pct_late,
    avg(delay_days) FILTER (delay_days > 0) AS avg_days_late,
    coalesce(sum(reviews), 0)::BIGINT AS n_reviews,
    100 * sum(complaints) / sum(reviews) AS pct_negative
FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
JOIN deliveries USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS reviews, count(*) FILTER (is_negative) AS complaints FROM valid_reviews GROUP BY ALL
) USING (order_id)
LEFT JOIN (SELECT DISTINCT * FROM shop_sellers) USING (seller_id)
WHERE delay_days IS NOT NULL
GROUP BY seller_id, seller_state
