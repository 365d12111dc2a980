-- uses: delivered_orders, segment_map
SELECT customer_unique_id, segment, n_since, spent_since
FROM (
    SELECT
        *,
        ceil(5 * count(*) OVER (ORDER BY last_date) / count(*) OVER ()) AS r_score,
        ceil(5 * count(*) OVER (ORDER BY spent) / count(*) OVER ()) AS m_score
    FROM (
        SELECT
            customer_unique_id,
            max(purchase_date) FILTER (purchase_date <= cut_date) AS last_date,
            sum(order_value) FILTER (purchase_date <= cut_date) AS spent,
            count(*) FILTER (purchase_date > cut_date) AS n_since,
            sum(order_value) FILTER (purchase_date > cut_date) AS spent_since
        FROM (
            SELECT
                *,
                order_purchase_timestamp::DATE AS purchase_date,
                max(order_purchase_timestamp::DATE) OVER () - INTERVAL 6 MONTHS AS cut_date
            FROM delivered_orders
        )
        WHERE n_payments > 0
        GROUP BY ALL
    )
    WHERE last_date IS NOT NULL
)
JOIN segment_map USING (r_score, m_score)
