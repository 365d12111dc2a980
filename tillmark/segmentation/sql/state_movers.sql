-- uses: purchases
SELECT
    customer_unique_id,
    count(*) AS n_orders,
    count(DISTINCT customer_state) AS n_states,
    arg_min(customer_state, place) AS first_state,
    arg_max(customer_state, place) AS latest_state,
    count(*) FILTER (customer_state <> state_before) AS n_moves
FROM (
    SELECT *, row_number() OVER in_time AS place, lag(customer_state) OVER in_time AS state_before
    FROM purchases
    WHERE customer_state IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
)
GROUP BY ALL
HAVING n_states > 1
