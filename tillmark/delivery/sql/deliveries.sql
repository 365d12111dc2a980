SELECT DISTINCT *, (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delay_days
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
