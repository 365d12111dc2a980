-- uses: record_fields
SELECT
    record_id,
    CASE
        WHEN gaps IS NULL THEN 'malformed'
        WHEN first_unfit IS NOT NULL THEN 'bad_value'
        WHEN list_bool_or(gaps) THEN 'missing'
        ELSE 'ok'
    END AS status,
    ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'][
        coalesce(first_unfit, list_position(gaps, true))
    ] AS bad_column,
    typed.* EXCLUDE (record_id, gaps, first_unfit)
FROM csv_records
LEFT JOIN (
    SELECT
        record_id,
        texts[1] AS order_id,
        integers[2] AS payment_sequential,
        texts[3] AS payment_type,
        try_cast(integers[4] AS INT) AS payment_installments,
        amounts[5] AS payment_value,
        [
            order_id IS NULL, payment_sequential IS NULL, payment_type IS NULL,
            payment_installments IS NULL, payment_value IS NULL
        ] AS gaps,
        list_min([place FOR place IN range(1, 6) IF gaps[place] AND texts[place] IS NOT NULL]) AS first_unfit
    FROM record_fields
    WHERE len(texts) = 5
) AS typed USING (record_id)
WHERE source_table = 'order_payments'
