-- uses: repeat_by_first_review
-- The p-value integrates the density of the statistic's square root by the midpoint rule.
SELECT
    n_customers,
    chi_square,
    dof,
    CASE WHEN chi_square = 0 THEN 1 ELSE
        list_sum([
            pow(t, dof - 1) * exp(-t * t / 2)
            FOR t IN [sqrt(chi_square) + (step + 0.5) / 50000 FOR step IN range(500000)]
        ]) / 50000 / pow(2, dof / 2 - 1) / gamma(dof / 2)
    END AS p_value,
    sqrt(chi_square / nullif(n_customers * least(dof, 1), 0)) AS cramers_v
FROM (
    SELECT
        coalesce(sum(observed), 0)::BIGINT AS n_customers,
        sum(CASE dof
            WHEN 0 THEN 0
            WHEN 1 THEN pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected
            ELSE pow(observed - expected, 2) / expected
        END) AS chi_square,
        max(dof)::INT AS dof
    FROM (
        SELECT
            *,
            (count(DISTINCT first_review_score) OVER () - 1) * (count(DISTINCT repeats) OVER () - 1) AS dof
        FROM (
            SELECT *, n_customers * sum(observed) OVER (PARTITION BY repeats) / sum(observed) OVER () AS expected
            FROM (
                SELECT *, unnest([false, true]) AS repeats, unnest([n_one_time, n_repeat]) AS observed
                FROM repeat_by_first_review
            )
        )
        WHERE expected > 0
    )
)
