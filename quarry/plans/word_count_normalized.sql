-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT lower(w) AS word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+')) AS w FROM text_lines)
GROUP BY 1
