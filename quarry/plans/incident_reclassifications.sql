-- DuckDB statement of the same result, over the input tables as views named after them.
WITH -- Record lines: not the header, exactly 22 CSV fields; f holds the unquoted fields (1-based).
rec AS (
  SELECT src_file, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM crime_lines
  WHERE line <> 'ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location'
    AND regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){21}')
),
v AS (
  SELECT src_file, line_no, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id, f[6] AS t, try_strptime(f[19], '%m/%d/%Y %I:%M:%S %p') AS u
  FROM rec
  WHERE regexp_full_match(f[19], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
),
w AS (
  SELECT id, t,
         first_value(t) OVER (PARTITION BY id ORDER BY u, src_file, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_type,
         last_value(t) OVER (PARTITION BY id ORDER BY u, src_file, line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_type
  FROM v WHERE id IS NOT NULL AND u IS NOT NULL
)
SELECT id, any_value(first_type) AS first_type, any_value(last_type) AS last_type, count(*) AS versions
FROM w GROUP BY id HAVING count(DISTINCT t) >= 2
