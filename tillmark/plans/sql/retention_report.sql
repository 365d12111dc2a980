-- uses: rfm_grid, late_share, first_review_chi_square
SELECT
    coalesce(sum(grid.n_customers), 0)::BIGINT AS n_customers,
    coalesce(sum(grid.revenue), 0)::DECIMAL(20, 2) AS revenue,
    (SELECT 100 * avg((frequency = 1)::INT) FROM rfm_values) AS pct_one_time,
    sum(pct_revenue * (m_score = 5)::INT) AS pct_revenue_top_fifth,
    100 * sum(grid.n_customers * is_priority) / sum(grid.n_customers) AS pct_customers_priority,
    sum(pct_revenue * is_priority) AS pct_revenue_priority,
    coalesce(sum(grid.n_customers) FILTER (segment = 'At Risk'), 0)::BIGINT AS n_at_risk,
    (SELECT pct_late FROM late_share) AS pct_late,
    (SELECT p_value FROM first_review_chi_square) AS p_value,
    (SELECT cramers_v FROM first_review_chi_square) AS cramers_v
FROM (SELECT *, (segment IN ('Champions', 'At Risk'))::INT AS is_priority FROM rfm_grid) AS grid
