-- uses: category_mix
SELECT
    row_number() OVER (ORDER BY sum(revenue) DESC, category)::INT AS position,
    category,
    round_even(round(10 * max(pct_overall), 9), 0) / 10 AS pct_total,
    max(pct) FILTER (segment = 'Champions') AS pct_champions,
    max(pct) FILTER (segment = 'At Risk') AS pct_at_risk,
    max(pct) FILTER (segment = 'New Customers') AS pct_new_customers,
    max(pct) FILTER (segment = 'Lost') AS pct_lost
FROM (SELECT *, round_even(round(10 * pct_of_segment, 9), 0) / 10 AS pct FROM category_mix)
GROUP BY category
QUALIFY position <= 10
