-- uses: duplicate_keys, orphan_keys, untranslated_categories
SELECT *, n_violations > 0 AND n_violations = sum(n_violations) OVER (ORDER BY position) AS stops_run
FROM (
    SELECT *, coalesce(CASE check_name
        WHEN 'primary_key' THEN (SELECT sum(n_surplus) FROM duplicate_keys WHERE table_name = checks.table_name)
        WHEN 'foreign_key' THEN (
            SELECT sum(n_rows) FROM orphan_keys WHERE table_name = checks.table_name AND column_name = column_names
        )
        ELSE (SELECT sum(n_rows) FROM untranslated_categories)
    END, 0)::BIGINT AS n_violations
    FROM (VALUES
        (1, 'primary_key', 'shop_customers', 'customer_id'),
        (2, 'primary_key', 'shop_orders', 'order_id'),
        (3, 'primary_key', 'order_items', 'order_id,order_item_id'),
        (4, 'primary_key', 'order_payments', 'order_id,payment_sequential'),
        (5, 'primary_key', 'order_reviews', 'review_id,order_id'),
        (6, 'primary_key', 'shop_products', 'product_id'),
        (7, 'primary_key', 'shop_sellers', 'seller_id'),
        (8, 'foreign_key', 'shop_orders', 'customer_id'),
        (9, 'foreign_key', 'order_items', 'order_id'),
        (10, 'foreign_key', 'order_items', 'product_id'),
        (11, 'foreign_key', 'order_items', 'seller_id'),
        (12, 'foreign_key', 'order_payments', 'order_id'),
        (13, 'foreign_key', 'order_reviews', 'order_id'),
        (14, 'translation', 'shop_products', 'product_category_name')
    ) AS checks(position, check_name, table_name, column_names)
)
