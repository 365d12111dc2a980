SELECT
    order_id,
    order_status,
    order_estimated_delivery_date::DATE AS estimated_date,
    if(order_status = 'delivered', 'delivered_late', 'overdue') AS alert,
    (if(order_status = 'delivered', order_delivered_customer_date, clock)::DATE - estimated_date)::INT AS days_late
FROM (
    SELECT DISTINCT ON (order_id) *, max(updated_at) OVER () AS clock
    FROM order_updates
    ORDER BY updated_at DESC, update_id DESC
)
WHERE days_late > 0 AND order_status IN ('delivered', 'created', 'approved', 'invoiced', 'processing', 'shipped')
