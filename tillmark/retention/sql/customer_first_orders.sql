-- uses: purchases
SELECT
    customer_unique_id,
    first(order_id ORDER BY order_purchase_timestamp, order_id) AS first_order_id,
    min(order_purchase_timestamp) AS first_purchase,
    count(*) AS n_orders
FROM purchases
GROUP BY ALL
