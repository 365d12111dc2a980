-- uses: raw_tables_size, raw_column_gaps
SELECT
    table_name,
    n_rows,
    count(*)::INT AS n_columns,
    100 * sum(n_missing) / nullif(n_rows * count(*), 0) AS pct_missing,
    n_rows - n_distinct AS n_duplicate_rows
FROM raw_tables_size
JOIN raw_column_gaps USING (table_name)
GROUP BY table_name, n_rows, n_distinct
