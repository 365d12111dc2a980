-- uses: rfm_customer_segments
SELECT
    row_number() OVER (ORDER BY cents DESC, segment)::INT AS position,
    segment,
    n_customers,
    round(1000 * n_customers / sum(n_customers) OVER ()) / 10 AS pct_customers,
    round(cents / n_customers) / 100 AS avg_monetary,
    (cents * 0.01)::DECIMAL(20, 2) AS revenue,
    round(1000 * cents / nullif(sum(cents) OVER (), 0)) / 10 AS pct_revenue,
    round(1000 * n_repeat / n_customers) / 10 AS pct_repeat
FROM (
    SELECT
        segment,
        count(*) AS n_customers,
        sum(100 * monetary)::BIGINT AS cents,
        count(*) FILTER (is_repeat_customer) AS n_repeat
    FROM rfm_customer_segments
    GROUP BY ALL
)
