-- uses: rfm_values
SELECT
    frequency,
    count(*) AS n_customers,
    round(10000 * n_customers / (SELECT count(*) FROM rfm_values)) / 100 AS pct_customers
FROM rfm_values
GROUP BY frequency
