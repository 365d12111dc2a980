-- uses: raw_tables_size, raw_column_gaps
SELECT table_name, column_name, n_missing, 100 * n_missing / n_rows AS pct_missing
FROM raw_tables_size
JOIN raw_column_gaps USING (table_name)
WHERE n_missing > 0
