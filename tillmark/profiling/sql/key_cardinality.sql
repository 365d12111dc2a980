SELECT
    'shop_customers' AS table_name,
    'customer_id' AS column_name,
    count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_distinct,
    count(*) - count(DISTINCT [customer_id]) AS n_surplus
FROM shop_customers
UNION ALL
SELECT
    'shop_customers',
    'customer_unique_id',
    count(*),
    count(DISTINCT customer_unique_id),
    count(*) - count(DISTINCT [customer_unique_id])
FROM shop_customers
UNION ALL
SELECT 'order_reviews', 'review_id', count(*), count(DISTINCT review_id), count(*) - count(DISTINCT [review_id])
FROM order_reviews
