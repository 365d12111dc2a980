-- uses: rfm_customer_segments, customer_first_orders
SELECT
    customer_unique_id,
    segment,
    first_order_id AS order_id,
    first_purchase::DATE AS purchase_date,
    recency,
    monetary,
    customer_state
FROM rfm_customer_segments
JOIN customer_first_orders USING (customer_unique_id)
WHERE segment IN ('New Customers', 'Potential Loyalists') AND recency BETWEEN 30 AND 60 AND n_orders = 1
