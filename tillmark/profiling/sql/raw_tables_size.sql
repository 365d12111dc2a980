SELECT *
FROM (
    SELECT 'shop_customers', count(*), count(DISTINCT whole_row) FROM shop_customers AS whole_row
    UNION ALL
    SELECT 'shop_sellers', count(*), count(DISTINCT whole_row) FROM shop_sellers AS whole_row
    UNION ALL
    SELECT 'shop_products', count(*), count(DISTINCT whole_row) FROM shop_products AS whole_row
    UNION ALL
    SELECT 'shop_orders', count(*), count(DISTINCT whole_row) FROM shop_orders AS whole_row
    UNION ALL
    SELECT 'order_items', count(*), count(DISTINCT whole_row) FROM order_items AS whole_row
    UNION ALL
    SELECT 'order_payments', count(*), count(DISTINCT whole_row) FROM order_payments AS whole_row
    UNION ALL
    SELECT 'order_reviews', count(*), count(DISTINCT whole_row) FROM order_reviews AS whole_row
    UNION ALL
    SELECT 'category_translation', count(*), count(DISTINCT whole_row)
    FROM (SELECT * EXCLUDE (line_no) FROM category_translation) AS whole_row
) AS sizes(table_name, n_rows, n_distinct)
