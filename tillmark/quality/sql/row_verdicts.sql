-- uses: clean_products, missing_markers
-- The verdict on each distinct row, by its primary key.
WITH parents AS (
    SELECT DISTINCT 'shop_customers' AS table_name, customer_id AS key_1, NULL::VARCHAR AS key_2, CASE
        WHEN [customer_id, coalesce(customer_unique_id, '')] && (FROM missing_markers) THEN 'missing'
        WHEN length(customer_zip_code_prefix) > 5 OR length(customer_state) > 2 THEN 'domain'
        ELSE 'accepted'
    END AS verdict
    FROM shop_customers
    UNION
    SELECT 'shop_sellers', seller_id, NULL, CASE
        WHEN [seller_id] && (FROM missing_markers) THEN 'missing'
        WHEN length(seller_zip_code_prefix) > 5 OR length(seller_state) > 2 THEN 'domain'
        ELSE 'accepted'
    END
    FROM shop_sellers
    UNION
    SELECT 'shop_products', product_id, NULL, CASE
        WHEN [product_id, product_category_name, coalesce(product_category_name_english, '')]
            && (FROM missing_markers) THEN 'missing'
        WHEN bad_number THEN 'domain'
        ELSE 'accepted'
    END
    FROM clean_products
), with_orders AS (
    FROM parents
    UNION
    SELECT 'shop_orders', order_id, NULL, CASE
        WHEN [order_id, coalesce(customer_id, ''), coalesce(order_status, '')] && (FROM missing_markers)
            OR order_purchase_timestamp IS NULL THEN 'missing'
        WHEN customer_id IN (
            SELECT key_1 FROM parents WHERE table_name = 'shop_customers' AND verdict = 'accepted'
        ) THEN 'accepted'
        ELSE 'orphan'
    END
    FROM shop_orders
), known AS (
    SELECT table_name || '/' || key_1 FROM with_orders WHERE verdict = 'accepted'
)
FROM with_orders
UNION
SELECT 'order_items', order_id, order_item_id::VARCHAR, CASE
    WHEN [order_id, coalesce(product_id, ''), coalesce(seller_id, '')] && (FROM missing_markers)
        OR price + freight_value IS NULL THEN 'missing'
    WHEN 'shop_orders/' || order_id IN (FROM known)
        AND 'shop_products/' || product_id IN (FROM known)
        AND 'shop_sellers/' || seller_id IN (FROM known) THEN 'accepted'
    ELSE 'orphan'
END
FROM order_items
UNION
SELECT 'order_payments', order_id, payment_sequential::VARCHAR, CASE
    WHEN [order_id, coalesce(payment_type, '')] && (FROM missing_markers)
        OR payment_installments + payment_value IS NULL THEN 'missing'
    WHEN 'shop_orders/' || order_id IN (FROM known) THEN 'accepted'
    ELSE 'orphan'
END
FROM order_payments
UNION
SELECT 'order_reviews', review_id, order_id, CASE
    WHEN [review_id, order_id] && (FROM missing_markers) OR review_score IS NULL THEN 'missing'
    WHEN review_score < 1 OR review_score > 5 THEN 'domain'
    WHEN 'shop_orders/' || order_id IN (FROM known) THEN 'accepted'
    ELSE 'orphan'
END
FROM order_reviews
