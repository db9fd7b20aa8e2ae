WITH words AS (
  SELECT src_file, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM text_lines
),
per_file AS (SELECT src_file, word, count(*) AS cnt FROM words GROUP BY ALL),
scored AS (
  SELECT *, cnt * ln((SELECT count(DISTINCT src_file) FROM text_lines)::DOUBLE / count(*) OVER (PARTITION BY word)) AS score
  FROM per_file
)
SELECT src_file, word, cnt, score, rank() OVER (PARTITION BY src_file ORDER BY round(score, 6) DESC)::INTEGER AS rnk
FROM scored
WHERE score > 0
QUALIFY rnk <= 10
