-- uses: record_fields
SELECT
    record_id,
    CASE
        WHEN texts IS NULL THEN 'malformed'
        WHEN list_count([texts[3], texts[6], texts[7]])
            > list_count([review_creation_date, review_answer_timestamp]) + (review_score IS NOT NULL)::INT
            THEN 'bad_value'
        ELSE 'ok'
    END AS status,
    typed.* EXCLUDE (record_id, texts)
FROM csv_records
LEFT JOIN (
    SELECT
        record_id,
        texts,
        texts[1] AS review_id,
        texts[2] AS order_id,
        try_cast(integers[3] AS SMALLINT) AS review_score,
        texts[4] AS review_comment_title,
        texts[5] AS review_comment_message,
        times[6] AS review_creation_date,
        times[7] AS review_answer_timestamp
    FROM record_fields
    WHERE len(texts) = 7
) AS typed USING (record_id)
WHERE source_table = 'order_reviews'
