-- uses: purchases
SELECT
    customer_unique_id,
    lag(order_id) OVER in_time AS first_order_id,
    order_id AS second_order_id,
    order_purchase_timestamp AS second_purchase,
    (order_purchase_timestamp::DATE - lag(order_purchase_timestamp::DATE) OVER in_time)::INT AS days_between,
    count(*) OVER (PARTITION BY customer_unique_id) AS n_orders
FROM purchases
WINDOW in_time AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
QUALIFY row_number() OVER in_time = 2
