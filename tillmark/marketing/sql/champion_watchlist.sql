-- uses: rfm_customer_segments
SELECT customer_unique_id, customer_state, recency, monetary, max(recency) OVER () - recency + 1 AS days_left
FROM rfm_customer_segments
WHERE r_score >= 4
QUALIFY segment = 'Champions' AND days_left <= 30
