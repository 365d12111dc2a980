-- uses: rfm_grid
SELECT
    row_number() OVER (ORDER BY r_score DESC)::INT AS position,
    r_score,
    max(pct_revenue) FILTER (m_score = 1) AS pct_revenue_m1,
    max(pct_revenue) FILTER (m_score = 2) AS pct_revenue_m2,
    max(pct_revenue) FILTER (m_score = 3) AS pct_revenue_m3,
    max(pct_revenue) FILTER (m_score = 4) AS pct_revenue_m4,
    max(pct_revenue) FILTER (m_score = 5) AS pct_revenue_m5,
    max(n_customers) FILTER (m_score = 1) AS n_customers_m1,
    max(n_customers) FILTER (m_score = 2) AS n_customers_m2,
    max(n_customers) FILTER (m_score = 3) AS n_customers_m3,
    max(n_customers) FILTER (m_score = 4) AS n_customers_m4,
    max(n_customers) FILTER (m_score = 5) AS n_customers_m5,
    max(segment) FILTER (m_score = 1) AS segment_m1,
    max(segment) FILTER (m_score = 2) AS segment_m2,
    max(segment) FILTER (m_score = 3) AS segment_m3,
    max(segment) FILTER (m_score = 4) AS segment_m4,
    max(segment) FILTER (m_score = 5) AS segment_m5
FROM rfm_grid
GROUP BY r_score
