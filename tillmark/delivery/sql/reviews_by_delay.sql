-- uses: binned_reviews
SELECT
    delay_bin,
    ['> 7 j d''avance', '1-7 j d''avance', 'à la date', '1-7 j de retard', '> 7 j de retard'][delay_bin] AS label,
    count(*) AS n_reviews,
    avg(review_score) AS avg_score,
    100 * avg(is_negative::INT) AS pct_negative
FROM binned_reviews
GROUP BY ALL
