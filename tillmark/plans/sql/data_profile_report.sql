-- uses: table_overview, missing_by_column, monthly_orders, order_status_shares
-- uses: order_value_summary, order_value_outliers, orders_per_customer_shares
SELECT
    sum(n_rows)::BIGINT AS n_rows,
    sum(n_duplicate_rows)::BIGINT AS n_duplicate_rows,
    (SELECT count(*) FROM missing_by_column) AS n_columns_with_missing,
    (SELECT count(DISTINCT customer_unique_id) FROM shop_customers) AS n_persons,
    (SELECT month_start FROM monthly_orders ORDER BY n_orders DESC, month_start LIMIT 1) AS busiest_month,
    (SELECT pct_orders FROM order_status_shares WHERE order_status = 'delivered') AS pct_delivered,
    (SELECT p50 FROM order_value_summary) AS median_order_value,
    (SELECT pct_above FROM order_value_outliers) AS pct_outliers,
    (SELECT pct_customers FROM orders_per_customer_shares WHERE basis = 'delivered' AND bucket = '1') AS pct_one_time
FROM table_overview
