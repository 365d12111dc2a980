-- uses: segment_category_analysis
SELECT
    category,
    segment,
    coalesce(sold.revenue, 0)::DECIMAL(20, 2) AS revenue,
    (10000 * coalesce(sold.revenue, 0))::DOUBLE
        / nullif(100 * sum(sold.revenue) OVER (PARTITION BY segment), 0) AS pct_of_segment,
    (10000 * sum(sold.revenue) OVER (PARTITION BY category))::DOUBLE
        / nullif(100 * sum(sold.revenue) OVER (), 0) AS pct_overall
FROM (
    SELECT DISTINCT category, unnest(list(DISTINCT segment) OVER ()) AS segment
    FROM segment_category_analysis
    WHERE category IS NOT NULL
)
LEFT JOIN segment_category_analysis AS sold USING (category, segment)
