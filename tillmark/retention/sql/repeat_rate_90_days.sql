-- uses: second_order_gaps
SELECT
    date_trunc('month', first_date)::DATE AS month_start,
    count(*) AS n_customers,
    count(*) FILTER (days_observed >= 90) AS n_observed,
    count(*) FILTER (days_observed >= 90 AND gap <= 90) AS n_repeat,
    100 * n_repeat / nullif(n_observed, 0) AS pct_repeat
FROM second_order_gaps
GROUP BY month_start
