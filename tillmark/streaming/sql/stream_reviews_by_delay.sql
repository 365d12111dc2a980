-- uses: binned_reviews
SELECT
    date_trunc('month', order_delivered_customer_date)::DATE AS delivery_month,
    delay_bin,
    count(*) AS n_reviews,
    avg(review_score) AS avg_score,
    100 * avg(is_negative::INT) AS pct_negative
FROM binned_reviews
GROUP BY ALL
