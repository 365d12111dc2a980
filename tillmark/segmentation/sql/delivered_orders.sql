-- uses: purchases, payment_totals
SELECT purchases.*, coalesce(n_payments, 0) AS n_payments, order_value
FROM purchases
LEFT JOIN payment_totals USING (order_id)
