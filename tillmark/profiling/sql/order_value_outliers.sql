-- uses: delivered_order_values
-- In cents, the quartiles and the fence are multiples of an eighth, which doubles hold exactly.
SELECT
    n_orders,
    low / 100 AS q1,
    high / 100 AS q3,
    fence / 100 AS upper_fence,
    coalesce(len([value FOR value IN everything IF value > fence]), 0) AS n_above,
    100 * n_above / nullif(n_orders, 0) AS pct_above,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments) WHERE payment_value = 0) AS n_zero_payments
FROM (
    SELECT
        count(*) AS n_orders,
        list(cents) AS everything,
        quantile_cont(cents, 0.25) AS low,
        quantile_cont(cents, 0.75) AS high,
        high + 1.5 * (high - low) AS fence
    FROM (SELECT (100 * order_value)::DOUBLE AS cents FROM delivered_order_values)
)
