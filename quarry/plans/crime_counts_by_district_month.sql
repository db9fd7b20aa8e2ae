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
dated AS (
  SELECT *, try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p') AS ts, try_strptime(f[19], '%m/%d/%Y %I:%M:%S %p') AS uts
  FROM rec
  WHERE regexp_full_match(f[3], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
    AND regexp_full_match(f[19], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
    AND try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p') IS NOT NULL AND try_strptime(f[19], '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
)
SELECT f[12] AS district, strftime(ts, '%Y%m') AS crime_month, count(*) AS crime_count FROM dated GROUP BY 1, 2
