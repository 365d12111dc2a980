-- uses: segment_geography
SELECT customer_state, sum(n_customers)::BIGINT AS n_customers, sum(revenue)::DECIMAL(20, 2) AS revenue
FROM segment_geography
GROUP BY ALL
