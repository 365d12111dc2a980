-- uses: rfm_values
SELECT bin, lower_edge, upper_edge, count(monetary) AS n_customers
FROM (
    SELECT
        range::INT AS bin,
        round(9 * pow(14000 / 9, (range - 1) / 49), 9) AS lower_edge,
        round(9 * pow(14000 / 9, range / 49), 9) AS upper_edge
    FROM range(1, 50)
)
LEFT JOIN rfm_values ON monetary >= lower_edge AND (monetary < upper_edge OR (bin = 49 AND monetary = 14000))
GROUP BY ALL
