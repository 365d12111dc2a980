-- uses: rfm_customer_segments, earlier_segments
SELECT *, 100 * n_customers / sum(n_customers) OVER (PARTITION BY from_segment) AS pct_of_from
FROM (
    SELECT
        coalesce(earlier.segment, 'Not Scored') AS from_segment,
        present.segment AS to_segment,
        count(*) AS n_customers
    FROM rfm_customer_segments AS present
    LEFT JOIN earlier_segments AS earlier USING (customer_unique_id)
    GROUP BY ALL
)
