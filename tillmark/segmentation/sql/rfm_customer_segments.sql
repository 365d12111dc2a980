-- uses: rfm_values, segment_map
SELECT
    scored.*,
    r_score + f_score + m_score AS rfm_total,
    (100 * r_score + 10 * f_score + m_score)::VARCHAR AS rfm_code,
    segment,
    frequency > 1 AS is_repeat_customer
FROM (
    SELECT
        * EXCLUDE (last_purchase_date, anchor_date),
        ceil(5 * count(*) OVER (ORDER BY last_purchase_date) / count(*) OVER ())::INT AS r_score,
        [1, 3, 4, 4, 5][least(frequency, 5)] AS f_score,
        ceil(5 * count(*) OVER (ORDER BY monetary) / count(*) OVER ())::INT AS m_score
    FROM rfm_values
) AS scored
JOIN segment_map USING (r_score, m_score)
