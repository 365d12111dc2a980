-- uses: rfm_customer_segments
SELECT
    *,
    abs(revenue + unattributed - payments_total) <= 1e-8 + 1e-5 * abs(payments_total) AS revenue_matches,
    revenue_matches AND n_surplus_rows + n_bad_scores = 0 AS passed
FROM (
    SELECT
        count(*) AS n_customers,
        count(*) - count(DISTINCT customer_unique_id) AS n_surplus_rows,
        count(*) - count(*) FILTER (regexp_full_match(rfm_code, '[1-5]{3}')) AS n_bad_scores,
        coalesce(sum(monetary), 0)::DECIMAL(20, 2) AS revenue
    FROM rfm_customer_segments
)
POSITIONAL JOIN (
    SELECT
        coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS payments_total,
        coalesce(sum(order_value) FILTER (customer_unique_id IS NULL), 0)::DECIMAL(20, 2) AS unattributed
    FROM payment_totals
    LEFT JOIN purchases USING (order_id)
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
)
