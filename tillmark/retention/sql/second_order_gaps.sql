-- uses: purchases
SELECT
    customer_unique_id,
    dates[1] AS first_date,
    dates[2] - dates[1] AS gap,
    max(dates[-1]) OVER () - dates[1] AS days_observed
FROM (SELECT customer_unique_id, list_sort(list(order_purchase_timestamp::DATE)) AS dates FROM purchases GROUP BY ALL)
