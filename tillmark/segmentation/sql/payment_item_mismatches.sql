-- uses: payment_totals
SELECT
    order_id,
    order_value AS paid,
    billed,
    (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(20, 2) AS difference,
    CASE
        WHEN paid IS NULL THEN if(billed IS NULL, 'empty', 'no_payments')
        WHEN billed IS NULL THEN 'no_items'
        ELSE if(difference > 0, 'overpaid', 'underpaid')
    END AS issue
FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered')
LEFT JOIN payment_totals USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(20, 2) AS billed
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id
) USING (order_id)
WHERE NOT coalesce(order_value = billed, false)
