-- uses: monthly_orders
SELECT
    month_start,
    count(order_id) AS n_orders,
    count(DISTINCT order_purchase_timestamp::DATE) AS n_days_with_orders,
    10 * n_days_with_orders < 9 * day(last_day(month_start)) AS is_partial
FROM (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly_orders
)
LEFT JOIN shop_orders ON date_trunc('month', order_purchase_timestamp) = month_start
GROUP BY month_start
