-- uses: delivered_orders
SELECT
    customer_unique_id,
    last(customer_state ORDER BY order_purchase_timestamp, order_id) AS customer_state,
    max(order_purchase_timestamp)::DATE AS last_purchase_date,
    max(latest_of_anyone)::DATE AS anchor_date,
    (anchor_date - last_purchase_date)::INT AS recency,
    count(*) AS frequency,
    sum(order_value)::DECIMAL(20, 2) AS monetary
FROM (SELECT *, max(order_purchase_timestamp) OVER () AS latest_of_anyone FROM delivered_orders)
WHERE n_payments > 0
GROUP BY customer_unique_id
