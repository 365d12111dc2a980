SELECT *, count(*) AS n_rows
FROM (
    SELECT 'shop_orders', 'customer_id', 'shop_customers', customer_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'order_items', 'order_id', 'shop_orders', order_id
    FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', 'shop_products', product_id
    FROM order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL
    SELECT 'order_items', 'seller_id', 'shop_sellers', seller_id
    FROM order_items ANTI JOIN shop_sellers USING (seller_id)
    UNION ALL
    SELECT 'order_payments', 'order_id', 'shop_orders', order_id
    FROM order_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_reviews', 'order_id', 'shop_orders', order_id
    FROM order_reviews ANTI JOIN shop_orders USING (order_id)
) AS orphans(table_name, column_name, parent_table, key_value)
GROUP BY ALL
