-- uses: missing_markers
-- Each record's fields as text, with missing ones as null, and what each would be as a number or a time.
SELECT
    record_id,
    source_table,
    [if(list_contains(markers, f), NULL, f) FOR f IN unquoted] AS texts,
    [if(regexp_full_match(f, '[+-]?[0-9]+([.]0+)?'), try_cast(f AS BIGINT), NULL) FOR f IN texts] AS integers,
    [
        CASE WHEN regexp_full_match(f, '[+-]?[0-9]+([.][0-9]+)?')
            THEN try_cast(try_cast(f AS DECIMAL(38, 2)) AS DECIMAL(10, 2))
        END
        FOR f IN texts
    ] AS amounts,
    [
        if(length(f) = 19 AND try_cast(f AS TIMESTAMP)::VARCHAR = f, try_cast(f AS TIMESTAMP), NULL)
        FOR f IN texts
    ] AS times
FROM (
    SELECT
        *,
        (FROM missing_markers) AS markers,
        [
            if(prefix(f, '"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS unquoted
    FROM csv_records
)
