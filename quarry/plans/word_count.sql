-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT word, count(*) AS cnt
FROM (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM text_lines)
GROUP BY 1
