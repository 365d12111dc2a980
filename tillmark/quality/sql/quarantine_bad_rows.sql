-- uses: row_verdicts, raw_tables_size
SELECT table_name, verdict, if(verdict = 'copy', n_rows - n_distinct, count(key_1)) AS n_rows
FROM (SELECT *, unnest(['copy', 'missing', 'domain', 'orphan', 'accepted']) AS verdict FROM raw_tables_size)
LEFT JOIN row_verdicts USING (table_name, verdict)
WHERE table_name <> 'category_translation'
GROUP BY table_name, verdict, n_rows, n_distinct
