-- uses: customer_first_orders
SELECT
    cohort_month,
    date_diff('month', cohort_month, date_trunc('month', order_purchase_timestamp))::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_unique_id) AS n_active,
    100 * n_active / cohort_size AS pct_active
FROM (
    SELECT
        customer_unique_id,
        date_trunc('month', first_purchase)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_first_orders
)
JOIN purchases USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
