-- uses: rfm_values
SELECT
    customer_state,
    count(*) AS n_customers,
    sum(monetary)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(prices), 0)::DECIMAL(20, 2) AS goods,
    coalesce(sum(shipping), 0)::DECIMAL(20, 2) AS freight,
    100 * freight::DOUBLE / nullif(goods + freight, 0) AS pct_freight,
    freight::DOUBLE / n_customers AS freight_per_customer
FROM rfm_values
LEFT JOIN (
    SELECT customer_unique_id, sum(price) AS prices, sum(freight_value) AS shipping
    FROM delivered_orders
    JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
    WHERE n_payments > 0
    GROUP BY ALL
) USING (customer_unique_id)
GROUP BY customer_state
