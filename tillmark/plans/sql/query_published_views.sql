-- uses: segment_category_analysis, segment_satisfaction, segment_positions
SELECT * EXCLUDE (n_reviews)
FROM segment_positions
LEFT JOIN (
    SELECT
        segment,
        count(*) AS n_customers,
        sum(monetary)::DECIMAL(20, 2) AS revenue,
        count(*) FILTER (is_repeat_customer) AS n_repeat
    FROM rfm_customer_segments
    GROUP BY ALL
) USING (segment)
LEFT JOIN segment_satisfaction USING (segment)
LEFT JOIN (
    SELECT segment, first(category ORDER BY revenue DESC, category) AS top_category
    FROM segment_category_analysis
    WHERE category IS NOT NULL
    GROUP BY ALL
) USING (segment)
