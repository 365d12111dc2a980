-- uses: clean_products
SELECT
    product_category_name,
    count(DISTINCT product_id) AS n_products,
    count(*) AS n_rows,
    coalesce(product_category_name IN (SELECT product_category_name FROM category_translation), false) AS is_listed
FROM clean_products
JOIN (SELECT product_id FROM shop_products) USING (product_id)
WHERE product_category_name_english IS NULL
GROUP BY product_category_name
