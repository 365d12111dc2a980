-- uses: raw_column_gaps, untranslated_categories
SELECT 'not_null' AS check_name, table_name, column_name, n_missing AS n_violations
FROM raw_column_gaps
WHERE suffix(column_name, '_id')
    OR table_name = 'order_payments'
    OR column_name IN ('order_status', 'order_purchase_timestamp', 'price', 'freight_value', 'review_score')
UNION ALL
SELECT 'not_null', 'shop_products', 'product_category_name', 0
UNION ALL
SELECT 'not_null', 'shop_products', 'product_category_name_english', coalesce(sum(n_rows), 0)::BIGINT
FROM untranslated_categories
UNION ALL
SELECT 'range', 'order_reviews', 'review_score', count(*)
FROM order_reviews WHERE review_score < 1 OR review_score > 5
UNION ALL
SELECT 'max_length', 'shop_customers', 'customer_zip_code_prefix', count(*)
FROM shop_customers WHERE length(customer_zip_code_prefix) > 5
UNION ALL
SELECT 'max_length', 'shop_customers', 'customer_state', count(*)
FROM shop_customers WHERE length(customer_state) > 2
UNION ALL
SELECT 'max_length', 'shop_sellers', 'seller_zip_code_prefix', count(*)
FROM shop_sellers WHERE length(seller_zip_code_prefix) > 5
UNION ALL
SELECT 'max_length', 'shop_sellers', 'seller_state', count(*)
FROM shop_sellers WHERE length(seller_state) > 2
