-- uses: customer_first_orders, rfm_values
SELECT *, round_even(10000 * n_customers / sum(n_customers) OVER (PARTITION BY basis), 0) / 100 AS pct_customers
FROM (
    SELECT basis, if(n_orders < 4, n_orders::VARCHAR, '4+') AS bucket, count(*) AS n_customers
    FROM (
        SELECT 'delivered' AS basis, n_orders FROM customer_first_orders
        UNION ALL
        SELECT 'paid', frequency FROM rfm_values
    )
    GROUP BY ALL
)
