SELECT *
FROM (VALUES
    (1, 'Champions'), (2, 'Potential Loyalists'), (3, 'At Risk'),
    (4, 'Need Attention'), (5, 'New Customers'), (6, 'Lost')
) AS listed(position, segment)
