WITH {_versions}, {_incidents},
weekly AS (
  SELECT primary_type, date_trunc('week', date)::DATE AS week_start, count(*) AS cnt FROM incidents GROUP BY ALL
),
calendar AS (
  SELECT primary_type, unnest(generate_series(first, last, INTERVAL 7 DAYS))::DATE AS week_start, first
  FROM (SELECT DISTINCT primary_type FROM weekly), (SELECT min(week_start) AS first, max(week_start) AS last FROM weekly)
),
filled AS (
  SELECT primary_type, week_start, first, coalesce(cnt, 0) AS cnt FROM calendar LEFT JOIN weekly USING (primary_type, week_start)
)
SELECT primary_type, week_start, cnt, total / 8 AS usual
FROM (
  SELECT *, sum(cnt) OVER w AS total, sum(cnt * cnt) OVER w AS squares
  FROM filled
  WINDOW w AS (PARTITION BY primary_type ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
WHERE week_start >= first + 56 AND cnt >= 5 AND 8 * cnt > total
  AND (8 * cnt - total) * (8 * cnt - total) > 9 * (8 * squares - total * total)
