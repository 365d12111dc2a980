-- uses: reactivation_rates
-- The two constants are the normal quantiles at 0.975 and 0.8.
SELECT
    segment,
    n_customers,
    pct_returned,
    CASE WHEN n_returned BETWEEN 1 AND n_customers - 1 THEN
        (1.959963984540 + 0.841621233573)
            * sqrt(pct_returned * (100 - pct_returned) * (1 / (0.1 * n_customers) + 1 / (0.9 * n_customers)))
    END AS detectable_points
FROM reactivation_rates
