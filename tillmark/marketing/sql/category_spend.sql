-- uses: purchased_items
SELECT
    customer_unique_id,
    category,
    sum(price)::DECIMAL(20, 2) AS spend,
    max(order_purchase_timestamp)::DATE AS last_bought
FROM purchased_items
WHERE category <> 'unknown'
GROUP BY ALL
