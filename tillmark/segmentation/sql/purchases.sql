SELECT DISTINCT order_id, customer_unique_id, customer_state, order_purchase_timestamp
FROM shop_orders
JOIN shop_customers USING (customer_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
