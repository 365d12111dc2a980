-- uses: delivered_order_values
SELECT bin, lower_edge, upper_edge, count(order_value) AS n_orders
FROM (
    SELECT
        range::INT AS bin,
        round(10 * pow(1.12, range - 1), 9) AS lower_edge,
        round(10 * pow(1.12, range), 9) AS upper_edge
    FROM range(1, 65)
)
LEFT JOIN delivered_order_values ON order_value >= lower_edge AND order_value < upper_edge
GROUP BY ALL
