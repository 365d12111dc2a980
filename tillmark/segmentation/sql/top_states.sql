-- uses: state_totals
SELECT
    row_number() OVER (ORDER BY revenue DESC, customer_state NULLS LAST)::INT AS position,
    *,
    round((100 * revenue)::DOUBLE / n_customers) / 100 AS revenue_per_customer
FROM state_totals
QUALIFY position <= 10
