-- Valid incident lines with their Updated On (uts), Date (ts, perhaps null) and all unquoted fields (f, from 1).
split AS (
  SELECT src_file, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM crime_lines
  WHERE line <> 'ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location'
    AND regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){21}')
),
versions AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS id, src_file, line_no, f,
         CASE WHEN regexp_full_match(f[3], '[0-9/]{10} [0-9:]{8} [AP]M') THEN try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p') END AS ts,
         CASE WHEN regexp_full_match(f[19], '[0-9/]{10} [0-9:]{8} [AP]M') THEN try_strptime(f[19], '%m/%d/%Y %I:%M:%S %p') END AS uts
  FROM split
  WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
