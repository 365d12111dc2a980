-- uses: payment_totals
SELECT order_id, order_value
FROM payment_totals
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
