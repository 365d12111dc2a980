-- uses: earlier_segments
SELECT
    segment,
    count(*) AS n_customers,
    count(*) FILTER (n_since > 0) AS n_returned,
    100 * n_returned / n_customers AS pct_returned,
    coalesce(sum(spent_since), 0)::DECIMAL(20, 2) AS revenue_since
FROM earlier_segments
GROUP BY segment
