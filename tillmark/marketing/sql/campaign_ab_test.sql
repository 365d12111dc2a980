-- uses: purchases
-- The p-value integrates both tails of the normal density by the midpoint rule.
WITH drawn AS (
    SELECT DISTINCT ON (campaign, customer_unique_id) *
    FROM campaign_contacts
    WHERE customer_unique_id IS NOT NULL AND assigned_at IS NOT NULL AND arm IN ('treatment', 'control')
    ORDER BY assigned_at, arm <> 'control'
), outcomes AS (
    SELECT *, EXISTS (
        FROM purchases
        WHERE purchases.customer_unique_id = drawn.customer_unique_id
            AND order_purchase_timestamp > assigned_at
            AND order_purchase_timestamp <= assigned_at + INTERVAL 2160 HOURS
    ) AS converted
    FROM drawn
), counts AS (
    SELECT
        campaign,
        count(*) FILTER (arm = 'treatment') AS n_treatment,
        count(*) FILTER (arm = 'control') AS n_control,
        count(*) FILTER (arm = 'treatment' AND converted) AS converted_treatment,
        count(*) FILTER (arm = 'control' AND converted) AS converted_control,
        100 * (converted_treatment / nullif(n_treatment, 0) - converted_control / nullif(n_control, 0))
            AS uplift_points,
        1 / nullif(n_treatment, 0) + 1 / nullif(n_control, 0) AS spread,
        greatest(abs(uplift_points) / 100 - spread / 2, 0) / sqrt(nullif(var_pop(converted::INT), 0) * spread) AS z
    FROM outcomes
    GROUP BY campaign
)
SELECT
    * EXCLUDE (spread, z),
    CASE
        WHEN spread IS NULL THEN NULL
        WHEN coalesce(z, 0) = 0 THEN 1
        ELSE list_sum([exp(-pow(z + (step + 0.5) / 50000, 2) / 2) FOR step IN range(500000)]) / 50000 * sqrt(2 / pi())
    END AS p_value
FROM counts
