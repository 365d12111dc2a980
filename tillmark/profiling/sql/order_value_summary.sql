-- uses: delivered_order_values
SELECT
    count(*) AS n_orders,
    avg(order_value) AS avg_value,
    stddev_samp(order_value) AS stddev_value,
    min(order_value) AS min_value,
    quantile_cont(order_value::DOUBLE, 0.5) AS p50,
    quantile_cont(order_value::DOUBLE, 0.9) AS p90,
    quantile_cont(order_value::DOUBLE, 0.99) AS p99,
    max(order_value) AS max_value
FROM delivered_order_values
