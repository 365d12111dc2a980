-- uses: conform_payment_records
SELECT
    outcome,
    count(record_id) AS n_records,
    if(outcome = 'stored', coalesce(sum(payment_value), 0), NULL)::DECIMAL(20, 2) AS total_value
FROM (SELECT unnest(['stored', 'duplicate', 'malformed', 'bad_value', 'missing']) AS outcome)
LEFT JOIN (
    SELECT *, CASE
        WHEN status <> 'ok' THEN status
        WHEN record_id = min(record_id) OVER (PARTITION BY status, order_id, payment_sequential) THEN 'stored'
        ELSE 'duplicate'
    END AS outcome
    FROM conform_payment_records
) USING (outcome)
GROUP BY outcome
