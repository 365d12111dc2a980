-- uses: binned_reviews
SELECT
    adjusted_for,
    count(n) AS n_strata,
    coalesce(sum(n), 0)::BIGINT AS n_reviews,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM (VALUES ('none'), ('state'), ('seller')) AS adjustments(adjusted_for)
LEFT JOIN (
    SELECT
        adjusted_for,
        count(*) AS n,
        count(*) FILTER (delay_days > 0 AND is_negative) AS a,
        count(*) FILTER (delay_days > 0 AND NOT is_negative) AS b,
        count(*) FILTER (delay_days <= 0 AND is_negative) AS c,
        count(*) FILTER (delay_days <= 0 AND NOT is_negative) AS d
    FROM (
        SELECT
            delay_days,
            is_negative,
            unnest(['none', 'state', 'seller']) AS adjusted_for,
            unnest(['', customer_state, seller_id]) AS stratum
        FROM binned_reviews
        LEFT JOIN (SELECT DISTINCT * FROM shop_customers) USING (customer_id)
        LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM order_items ORDER BY order_item_id) USING (order_id)
    )
    WHERE stratum IS NOT NULL
    GROUP BY adjusted_for, stratum
) USING (adjusted_for)
GROUP BY ALL
