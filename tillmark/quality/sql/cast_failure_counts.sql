-- uses: record_fields
WITH layouts AS (
    SELECT 'shop_customers' AS source_table, list(struct_pack(column_name, column_type)) AS layout
    FROM (DESCRIBE shop_customers)
    UNION ALL
    SELECT 'shop_sellers', list(struct_pack(column_name, column_type)) FROM (DESCRIBE shop_sellers)
    UNION ALL
    SELECT 'shop_products', list(struct_pack(column_name, column_type)) FROM (DESCRIBE shop_products)
    UNION ALL
    SELECT 'shop_orders', list(struct_pack(column_name, column_type)) FROM (DESCRIBE shop_orders)
    UNION ALL
    SELECT 'order_items', list(struct_pack(column_name, column_type)) FROM (DESCRIBE order_items)
    UNION ALL
    SELECT 'order_payments', list(struct_pack(column_name, column_type)) FROM (DESCRIBE order_payments)
    UNION ALL
    SELECT 'order_reviews', list(struct_pack(column_name, column_type)) FROM (DESCRIBE order_reviews)
), fields AS (
    SELECT *, unnest(layout, recursive := true), generate_subscripts(layout, 1) AS place FROM layouts
), outcomes AS (
    SELECT source_table, column_name, CASE
        WHEN len(texts) IS DISTINCT FROM len(layout) THEN 'malformed'
        WHEN texts[place] IS NULL THEN 'missing'
        WHEN CASE column_type
            WHEN 'VARCHAR' THEN false
            WHEN 'TIMESTAMP' THEN times[place] IS NULL
            WHEN 'DECIMAL(10,2)' THEN amounts[place] IS NULL
            WHEN 'BIGINT' THEN integers[place] IS NULL
            WHEN 'SMALLINT' THEN try_cast(integers[place] AS SMALLINT) IS NULL
            ELSE try_cast(integers[place] AS INT) IS NULL
        END THEN 'failed'
        ELSE 'ok'
    END AS outcome
    FROM record_fields
    JOIN fields USING (source_table)
)
SELECT
    source_table AS table_name,
    column_name,
    count(*) AS n_records,
    count(*) FILTER (outcome = 'malformed') AS n_malformed,
    count(*) FILTER (outcome = 'missing') AS n_missing,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    count(*) FILTER (outcome = 'ok') AS n_ok
FROM outcomes
GROUP BY ALL
