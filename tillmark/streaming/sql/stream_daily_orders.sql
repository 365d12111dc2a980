-- uses: deliveries
SELECT
    order_purchase_timestamp::DATE AS purchase_date,
    count(*) AS n_orders,
    count(*) FILTER (order_status = 'delivered') AS n_delivered,
    count(*) FILTER (delay_days > 0) AS n_late,
    100 * n_late / nullif(n_delivered, 0) AS pct_late
FROM (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)
LEFT JOIN (SELECT order_id, delay_days FROM deliveries) USING (order_id)
GROUP BY purchase_date
