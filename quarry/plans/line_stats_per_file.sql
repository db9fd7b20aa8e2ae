-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT src_file, count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \t\r\x{00A0}]+')) AS blank_lines,
       CAST(max(length(line)) AS INTEGER) AS max_chars,
       CAST(sum(len(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ' '), ' ') END)) AS BIGINT) AS tokens
FROM text_lines GROUP BY 1
