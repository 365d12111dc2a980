-- uses: second_order_gaps
SELECT *, product(1 - n_repeat / n_at_risk) OVER (ORDER BY n_days) AS survival
FROM (
    SELECT
        n_days,
        (sum(count(*)) OVER (ORDER BY n_days DESC))::BIGINT AS n_at_risk,
        count(gap) AS n_repeat,
        count(*) - count(gap) AS n_censored
    FROM (SELECT gap, coalesce(gap, days_observed)::INT AS n_days FROM second_order_gaps)
    GROUP BY n_days
)
