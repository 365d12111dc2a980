-- uses: rfm_customer_segments
SELECT * FROM rfm_customer_segments
