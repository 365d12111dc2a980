SELECT *, count(*) AS n_rows, count(*) - 1 AS n_surplus
FROM (
    SELECT 'shop_customers' AS table_name, customer_id AS key_1, NULL::VARCHAR AS key_2 FROM shop_customers
    UNION ALL SELECT 'shop_sellers', seller_id, NULL FROM shop_sellers
    UNION ALL SELECT 'shop_products', product_id, NULL FROM shop_products
    UNION ALL SELECT 'shop_orders', order_id, NULL FROM shop_orders
    UNION ALL SELECT 'order_items', order_id, order_item_id::VARCHAR FROM order_items
    UNION ALL SELECT 'order_payments', order_id, payment_sequential::VARCHAR FROM order_payments
    UNION ALL SELECT 'order_reviews', review_id, order_id FROM order_reviews
)
GROUP BY ALL
HAVING n_rows > 1
