-- uses: purchases, clean_products
SELECT purchases.*, product_category_name_english AS category, coalesce(price, 0) AS price
FROM purchases
JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
JOIN clean_products USING (product_id)
