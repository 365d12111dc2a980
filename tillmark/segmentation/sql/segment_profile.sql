-- uses: rfm_customer_segments, segment_positions
SELECT
    *,
    100 * n_customers / sum(n_customers) OVER () AS pct_customers,
    100 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS pct_revenue
FROM segment_positions
LEFT JOIN (
    SELECT
        segment,
        count(*) AS n_customers,
        median(recency::DOUBLE) AS median_recency,
        avg(monetary) AS avg_monetary,
        median(monetary::DOUBLE) AS median_monetary,
        100 * avg(is_repeat_customer::INT) AS pct_repeat,
        sum(monetary)::DECIMAL(20, 2) AS revenue
    FROM rfm_customer_segments
    GROUP BY ALL
) USING (segment)
