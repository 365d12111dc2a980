SELECT order_id, count(*) AS n_payments, sum(coalesce(payment_value, 0))::DECIMAL(20, 2) AS order_value
FROM (SELECT DISTINCT * FROM order_payments)
GROUP BY order_id
