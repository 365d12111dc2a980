-- uses: rfm_customer_segments, purchased_items
SELECT
    category,
    revenue_per_order,
    100 * high::DOUBLE / nullif(sum(high) OVER (), 0) AS pct_of_high_value,
    100 * low::DOUBLE / nullif(sum(low) OVER (), 0) AS pct_of_low_value,
    pct_of_high_value / nullif(pct_of_low_value, 0) AS tilt
FROM (
    SELECT
        category,
        sum(price)::DOUBLE / count(DISTINCT order_id) AS revenue_per_order,
        sum(price * (r_score <> 3 AND m_score > 3)::INT) AS high,
        sum(price * (r_score <> 3 AND m_score < 3)::INT) AS low
    FROM purchased_items
    JOIN rfm_customer_segments USING (customer_unique_id)
    WHERE category IS NOT NULL
    GROUP BY category
)
