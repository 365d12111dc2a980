-- uses: category_spend
WITH buyers AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM category_spend)
SELECT
    a.category AS from_category,
    b.category AS to_category,
    a.n AS n_from,
    b.n AS n_to,
    count(*) AS n_both,
    n_both / a.n AS confidence,
    n_both * (SELECT count(DISTINCT customer_unique_id) FROM buyers) / (a.n * b.n) AS lift
FROM buyers AS a
JOIN buyers AS b ON a.customer_unique_id = b.customer_unique_id AND a.category <> b.category
GROUP BY 1, 2, 3, 4
