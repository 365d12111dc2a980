-- uses: delivered_orders, segment_map
WITH standings AS (
    SELECT month_start, customer_unique_id, max(order_purchase_timestamp)::DATE AS last_date, sum(order_value) AS spent
    FROM (SELECT DISTINCT date_trunc('month', order_purchase_timestamp)::DATE AS month_start FROM delivered_orders)
    JOIN delivered_orders ON order_purchase_timestamp < month_start + INTERVAL 1 MONTH
    WHERE n_payments > 0
    GROUP BY ALL
), scored AS (
    SELECT
        *,
        ceil(5 * count(*) OVER (that_month ORDER BY last_date) / count(*) OVER that_month) AS r_score,
        ceil(5 * count(*) OVER (that_month ORDER BY spent) / count(*) OVER that_month) AS m_score
    FROM standings
    WINDOW that_month AS (PARTITION BY month_start)
)
SELECT
    month_start,
    segment,
    count(*) AS n_customers,
    sum(spent)::DECIMAL(20, 2) AS revenue,
    count(*) - count(*) FILTER (stayed) AS n_entered
FROM (
    SELECT *, segment = lag(segment) OVER (PARTITION BY customer_unique_id ORDER BY month_start) AS stayed
    FROM scored
    JOIN segment_map USING (r_score, m_score)
)
GROUP BY ALL
