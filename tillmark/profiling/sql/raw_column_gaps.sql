-- NaN is found by its text, since DuckDB would rule it out from Parquet statistics, which skip it.
SELECT *
FROM (
    SELECT 'shop_customers' AS table_name, count(*) - count(COLUMNS(*)) FROM shop_customers
    UNION ALL BY NAME
    SELECT 'shop_sellers' AS table_name, count(*) - count(COLUMNS(*)) FROM shop_sellers
    UNION ALL BY NAME
    SELECT 'shop_products' AS table_name, count(*) - count(COLUMNS(*))
    FROM (
        SELECT
            product_id,
            product_category_name,
            nullif(COLUMNS(* EXCLUDE (product_id, product_category_name))::VARCHAR, 'nan')
        FROM shop_products
    )
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, count(*) - count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) - count(COLUMNS(*)) FROM order_items
    UNION ALL BY NAME
    SELECT 'order_payments' AS table_name, count(*) - count(COLUMNS(*)) FROM order_payments
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, count(*) - count(COLUMNS(*)) FROM order_reviews
    UNION ALL BY NAME
    SELECT 'category_translation' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT * EXCLUDE (line_no) FROM category_translation)
)
UNPIVOT (n_missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
