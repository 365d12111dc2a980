-- uses: rfm_values
SELECT
    bin::INT AS bin,
    (low * 40 + (bin - 1) * width) / 40 AS lower_edge,
    (low * 40 + bin * width) / 40 AS upper_edge,
    (
        SELECT count(*)
        FROM rfm_values
        WHERE 40 * (recency - low) >= (bin - 1) * width AND (40 * (recency - low) < bin * width OR bin = 40)
    ) AS n_customers
FROM (
    SELECT
        min(recency) - if(min(recency) = max(recency), 0.5, 0)::DOUBLE AS low,
        greatest(max(recency) - min(recency), 1) AS width,
        unnest(range(1, 41)) AS bin
    FROM rfm_values
)
WHERE low IS NOT NULL
