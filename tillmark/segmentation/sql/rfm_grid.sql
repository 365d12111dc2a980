-- uses: rfm_customer_segments
SELECT *, 100 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS pct_revenue
FROM (
    SELECT r_score, m_score, segment, count(*) AS n_customers, sum(monetary)::DECIMAL(20, 2) AS revenue
    FROM rfm_customer_segments
    GROUP BY ALL
)
