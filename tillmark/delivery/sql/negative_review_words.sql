-- uses: review_delays
WITH mentions AS (
    SELECT DISTINCT review_id, order_id, is_negative, delay_days,
        lower(unnest(regexp_extract_all(concat(review_comment_title, ' ', review_comment_message), '\pL+'))) AS word
    FROM review_delays
    JOIN order_reviews USING (review_id, order_id)
), counts AS (
    SELECT
        word,
        count(*) FILTER (is_negative) AS n_negative,
        count(*) FILTER (NOT is_negative) AS n_other,
        count(*) FILTER (is_negative AND delay_days > 0) AS n_negative_late
    FROM mentions
    GROUP BY word
)
SELECT *,
    ((n_negative + 1) / (sum(n_negative) OVER () + count(*) OVER ()))
        / ((n_other + 1) / (sum(n_other) OVER () + count(*) OVER ())) AS negative_ratio
FROM counts
