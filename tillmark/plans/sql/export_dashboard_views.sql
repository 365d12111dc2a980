-- uses: rfm_customer_segments, segment_category_analysis, segment_satisfaction, segment_geography
SELECT
    view_name,
    position::INT AS position,
    header,
    count(fields) AS n_rows,
    count(fields) - count(nullif(fields[position], '')) AS n_empty,
    (sum(try_cast(fields[position] AS DECIMAL(20, 2))) FILTER (
        header NOT IN ('customer_unique_id', 'customer_state', 'rfm_code', 'category')
    ))::DECIMAL(20, 2) AS total
FROM (
    SELECT view_name, unnest(headers) AS header, generate_subscripts(headers, 1) AS position
    FROM (VALUES
        ('rfm_customer_segments', [
            'customer_unique_id', 'customer_state', 'recency', 'frequency', 'monetary', 'r_score', 'f_score',
            'm_score', 'rfm_total', 'rfm_code', 'segment', 'is_repeat_customer'
        ]),
        ('segment_category_analysis', ['segment', 'category', 'nb_commandes', 'revenu_categorie']),
        ('segment_satisfaction', ['segment', 'note_moyenne', 'nb_avis', 'pct_avis_negatifs']),
        ('segment_geography', ['segment', 'customer_state', 'nb_clients', 'revenu_total'])
    ) AS files(view_name, headers)
)
LEFT JOIN (
    SELECT 'rfm_customer_segments', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM rfm_customer_segments
    UNION ALL
    SELECT 'segment_category_analysis', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM segment_category_analysis
    UNION ALL
    SELECT 'segment_satisfaction', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM segment_satisfaction
    UNION ALL
    SELECT 'segment_geography', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM segment_geography
) AS lines(view_name, fields) USING (view_name)
GROUP BY ALL
