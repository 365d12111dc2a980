-- uses: deliveries
SELECT
    position,
    stage,
    avg(epoch(took) / 86400) FILTER (delay_days <= 0) AS avg_days_on_time,
    avg(epoch(took) / 86400) FILTER (delay_days > 0) AS avg_days_late,
    avg_days_late - avg_days_on_time AS days_lost
FROM (
    SELECT
        delay_days,
        unnest([1, 2, 3]) AS position,
        unnest(['payment_approval', 'seller_handling', 'carrier_transit']) AS stage,
        unnest([
            order_approved_at - order_purchase_timestamp,
            order_delivered_carrier_date - order_approved_at,
            order_delivered_customer_date - order_delivered_carrier_date
        ]) AS took
    FROM deliveries
    WHERE COLUMNS(* EXCLUDE (customer_id)) IS NOT NULL
)
GROUP BY position, stage
