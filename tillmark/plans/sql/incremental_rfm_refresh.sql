-- uses: merge_order_updates, rfm_customer_segments
WITH totals AS (
    SELECT
        customer_unique_id,
        last(customer_state ORDER BY order_purchase_timestamp, order_id) AS customer_state,
        min(days_ago)::INT AS recency,
        count(*) AS frequency,
        sum(order_value)::DECIMAL(20, 2) AS monetary
    FROM (
        SELECT *, max(order_purchase_timestamp::DATE) OVER () - order_purchase_timestamp::DATE AS days_ago
        FROM merge_order_updates
        JOIN (SELECT DISTINCT * FROM shop_customers WHERE customer_unique_id IS NOT NULL) USING (customer_id)
        WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    )
    JOIN payment_totals USING (order_id)
    GROUP BY ALL
), scored AS (
    SELECT
        *,
        ceil(5 * count(*) OVER (ORDER BY -recency) / count(*) OVER ())::INT AS r_score,
        [1, 3, 4, 4, 5][least(frequency, 5)] AS f_score,
        ceil(5 * count(*) OVER (ORDER BY monetary) / count(*) OVER ())::INT AS m_score,
        r_score + f_score + m_score AS rfm_total,
        (100 * r_score + 10 * f_score + m_score)::VARCHAR AS rfm_code
    FROM totals
)
SELECT scored.*, segment, frequency > 1 AS is_repeat_customer, previous_segment
FROM scored
JOIN segment_map USING (r_score, m_score)
LEFT JOIN (SELECT customer_unique_id, segment AS previous_segment FROM rfm_customer_segments) USING (customer_unique_id)
