-- uses: rfm_customer_segments
SELECT
    score,
    coalesce(r.n, 0) AS n_r,
    round_even(1000 * r.n / sum(r.n) OVER (), 0) / 10 AS pct_r,
    coalesce(m.n, 0) AS n_m,
    round_even(1000 * m.n / sum(m.n) OVER (), 0) / 10 AS pct_m
FROM (SELECT r_score AS score, count(*) AS n FROM rfm_customer_segments GROUP BY ALL) AS r
FULL JOIN (SELECT m_score AS score, count(*) AS n FROM rfm_customer_segments GROUP BY ALL) AS m USING (score)
