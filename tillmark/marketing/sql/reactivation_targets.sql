-- uses: rfm_customer_segments, category_spend
SELECT
    customer_unique_id,
    row_number() OVER (PARTITION BY customer_unique_id ORDER BY spend DESC, category)::INT AS position,
    category,
    spend,
    last_bought,
    recency,
    monetary
FROM rfm_customer_segments
LEFT JOIN category_spend USING (customer_unique_id)
WHERE segment = 'At Risk'
