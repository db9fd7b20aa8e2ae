-- DuckDB statement of the same result, over the input tables as views named after them.
WITH -- Record lines: not the header, exactly 22 CSV fields; f holds the unquoted fields (1-based).
rec AS (
  SELECT src_file, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM crime_lines
  WHERE line <> 'ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location'
    AND regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){21}')
)
SELECT f[6] AS crime_type, count(*) AS crime_count, count(*) FILTER (WHERE f[9] = 'true') AS arrests,
       CAST(count(*) FILTER (WHERE f[9] = 'true') AS DOUBLE) / count(*) AS arrest_share
FROM rec GROUP BY 1
