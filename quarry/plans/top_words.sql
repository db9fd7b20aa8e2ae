-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT word, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT lower(w) AS word, count(*) AS cnt, rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM (SELECT unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+')) AS w FROM text_lines)
  GROUP BY 1
) WHERE rnk <= 10
