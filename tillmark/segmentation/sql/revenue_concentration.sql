-- uses: rfm_values
SELECT
    *,
    100 * (sum(revenue) OVER (ORDER BY spend_percentile DESC))::DOUBLE / nullif(sum(revenue) OVER (), 0)
        AS pct_revenue_at_or_above
FROM (
    SELECT
        spend_percentile,
        count(*) AS n_customers,
        min(monetary) AS min_monetary,
        max(monetary) AS max_monetary,
        sum(monetary)::DECIMAL(20, 2) AS revenue
    FROM (
        SELECT monetary, ceil(100 * count(*) OVER (ORDER BY monetary) / count(*) OVER ())::INT AS spend_percentile
        FROM rfm_values
    )
    GROUP BY ALL
)
