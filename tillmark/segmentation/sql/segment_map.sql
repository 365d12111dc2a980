-- The segment of every cell, spelt out: one row per recency score, one entry per monetary score.
SELECT r_score, generate_subscripts(cells, 1)::INT AS m_score, unnest(cells) AS segment
FROM (VALUES
    (5, ['New Customers', 'New Customers', 'Potential Loyalists', 'Champions', 'Champions']),
    (4, ['New Customers', 'New Customers', 'Potential Loyalists', 'Champions', 'Champions']),
    (3, ['Need Attention', 'Need Attention', 'Potential Loyalists', 'Potential Loyalists', 'Potential Loyalists']),
    (2, ['Lost', 'Lost', 'Need Attention', 'At Risk', 'At Risk']),
    (1, ['Lost', 'Lost', 'Need Attention', 'At Risk', 'At Risk'])
) AS grid(r_score, cells)
