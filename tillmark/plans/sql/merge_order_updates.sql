SELECT DISTINCT ON (order_id) * EXCLUDE (update_id, updated_at, received_at), update_id AS last_update_id
FROM (FROM shop_orders UNION ALL BY NAME FROM order_updates)
ORDER BY updated_at DESC NULLS LAST, update_id DESC
