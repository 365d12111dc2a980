-- uses: customer_first_orders
SELECT
    year(first_purchase) || 'Q' || quarter(first_purchase) AS cohort,
    date_trunc('quarter', first_purchase)::DATE AS quarter_start,
    count(*) AS n_customers,
    count(*) FILTER (n_orders > 1) AS n_repeat,
    100 * avg((n_orders > 1)::INT) AS pct_repeat
FROM customer_first_orders
GROUP BY ALL
HAVING n_customers >= 100
