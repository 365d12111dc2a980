-- uses: review_delays
SELECT
    count(*) AS n_reviews,
    count(*) FILTER (delay_days > 0) AS n_late,
    100 * n_late / nullif(n_reviews, 0) AS pct_late
FROM review_delays
