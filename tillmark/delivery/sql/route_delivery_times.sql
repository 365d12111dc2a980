-- uses: deliveries
SELECT
    seller_state,
    customer_state,
    count(*) AS n_orders,
    100 * avg((actual > promised)::INT) AS pct_late,
    avg(promised) AS avg_promised_days,
    quantile_cont(actual, 0.5) AS median_days,
    quantile_cont(actual, 0.9) AS p90_days
FROM (
    SELECT DISTINCT
        order_id,
        seller_state,
        customer_state,
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS actual,
        order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE AS promised
    FROM deliveries
    JOIN shop_customers USING (customer_id)
    JOIN order_items USING (order_id)
    JOIN shop_sellers USING (seller_id)
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
