-- uses: state_totals
SELECT
    row_number() OVER (ORDER BY revenue DESC, customer_state)::INT AS position,
    *,
    100 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS pct_revenue,
    revenue::DOUBLE / n_customers AS revenue_per_customer
FROM state_totals
WHERE customer_state IS NOT NULL
