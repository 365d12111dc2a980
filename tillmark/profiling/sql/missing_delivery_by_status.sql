SELECT
    order_status,
    count(*) - count(order_delivered_customer_date) AS n_missing,
    count(order_delivered_customer_date) AS n_present
FROM shop_orders
WHERE order_status IS NOT NULL
GROUP BY ALL
