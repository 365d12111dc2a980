SELECT
    row_number() OVER (ORDER BY n_orders DESC, order_status)::INT AS position,
    *,
    round_even(10000 * n_orders / sum(n_orders) OVER (), 0) / 100 AS pct_orders
FROM (SELECT order_status, count(*) AS n_orders FROM shop_orders WHERE order_status IS NOT NULL GROUP BY ALL)
